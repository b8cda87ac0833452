"""Operators of a training-data pipeline: tokens, duplicates, filters, search and scoring.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to the tables of a folder.
"""
