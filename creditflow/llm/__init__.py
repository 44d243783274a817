"""Preparation of training text for language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to
the ``documents``, ``pages`` and ``labels`` tables of a data folder.
"""
