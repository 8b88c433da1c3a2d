"""Operators for preparing text corpora for language-model training.

Each module holds one operator. An operator takes a DataFrame of documents and
the names of its id and text columns, reads only those two columns (others may
have any name) and returns a new DataFrame. The functions in ``jobs`` apply the
operators to a stored ``documents`` table.
"""
