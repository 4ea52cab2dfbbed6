"""Structured Streaming jobs: daily activity, customer totals and rescoring as sales arrive."""
