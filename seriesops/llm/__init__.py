"""Operators that prepare text corpora for language-model training: duplicates, leaks, quality, licences, tokens.

Each module holds one operator with its own interface and the job that applies it to the tables of a
data folder. Nothing else in the library imports this package.
"""
