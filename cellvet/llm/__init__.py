"""Operators that prepare web-scale text for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
