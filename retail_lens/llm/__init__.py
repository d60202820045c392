"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or raw pages); ``jobs`` applies them to
whole tables.  Nothing else in the library imports this subpackage.
"""
