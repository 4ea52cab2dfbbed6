"""Preparing text for language-model training: filtering, deduplication, mixing, tokens and packing.

Each module holds one operator, a function from DataFrames to a DataFrame; ``queries`` applies them
to whole tables.  Nothing else in the library imports this subpackage.
"""
