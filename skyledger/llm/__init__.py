"""Operators that turn raw documents, pages and embeddings into training data.

Each subpackage contains one operator, or two that share an input. `queries` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
