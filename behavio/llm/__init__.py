"""Preparation of text corpora for training language models.

Each module is one operator on DataFrames: finding copies, filtering, mixing,
packing and archiving.  Nothing else in the library imports this package.
"""
