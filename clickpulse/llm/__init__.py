"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the ``documents``, ``embeddings`` and ``benchmark`` tables.
Nothing outside this subpackage depends on it.
"""
