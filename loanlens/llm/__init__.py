"""Operators for preparing text and embedding corpora for language-model training.

Each module holds one operator that takes DataFrames and column names; ``queries``
applies them to a folder of tables. Nothing else in the library imports this package.
"""
