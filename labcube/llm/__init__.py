"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and one query that
applies it to a whole table folder.  Nothing outside this subpackage imports it.
"""
