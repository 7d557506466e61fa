"""Preparing text and vectors for training language models.

Each module holds one operator with its general interface; ``jobs`` applies
the operators to the tables of a data folder. Nothing else in the library
imports this package.
"""
