"""Operators that turn raw documents, pages and embeddings into training data for language models.

Each module implements one DataFrame operator. ``queries`` applies them to a directory of tables
with production parameters. Nothing else in the library depends on this package.
"""
