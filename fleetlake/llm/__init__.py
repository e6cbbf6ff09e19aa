"""Operators that prepare text for training language models.

Each module holds one operator; ``jobs`` applies them to the ``documents``, ``pages``
and ``embeddings`` tables. Nothing else in the library depends on this package.
"""
