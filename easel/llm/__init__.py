"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` runs them over a folder of
tables. Nothing outside this package imports it.
"""
