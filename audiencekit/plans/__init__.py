"""Workflows (training, scoring, the whole run) and the named jobs over a table folder."""
