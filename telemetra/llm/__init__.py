"""Operators that turn raw text into training data for language models.

Each module holds one operator: a function over DataFrames with its own
parameters. ``queries`` applies them to a folder of tables.
"""
