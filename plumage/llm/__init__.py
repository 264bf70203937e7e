"""Operators that turn crawled pages and documents into training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a dataset folder.
"""
