"""Operators that prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators take and return DataFrames;
``queries`` applies them to the tables in a data directory.

Operators that add columns preserve every input row and all other columns, regardless of their
names. An input column with the same name as an added column is replaced.
"""
