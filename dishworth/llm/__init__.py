"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless
documented otherwise, they return one row per input row, including duplicates and null ids, and
added columns overwrite existing columns of the same name. `jobs` applies each operator to the
tables in a data directory. No other part of the library imports this package.
"""
