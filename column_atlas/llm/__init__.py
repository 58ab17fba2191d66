"""Preparing text and vectors for language-model training.

Each module is one operator over DataFrames of documents (``doc_id``, ``text``
and any further columns) or vectors; ``jobs`` runs them over a folder of
tables.
"""
