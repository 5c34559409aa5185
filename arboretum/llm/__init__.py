"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to the stored tables.
"""
