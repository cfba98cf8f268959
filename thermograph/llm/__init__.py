"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies the operators to whole stored tables.
"""
