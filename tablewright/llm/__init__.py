"""Preparation of text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies every operator to the tables of a folder.  Nothing else in the
library imports this package.
"""
