"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames:
deduplication at several levels, language identification, URL filtering,
chat formatting, tokenization and sequence packing.  ``jobs`` applies them
to the tables of a data folder.  Nothing else in the library depends on this
subpackage.
"""
