"""Operators that prepare text, web pages and vectors for training language models.

Every module holds one operator with its own general interface, and the job that applies it
to the tables of a folder. Nothing else in the library depends on this package.
"""
