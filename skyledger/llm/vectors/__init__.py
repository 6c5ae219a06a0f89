"""Exact search and near-duplicate detection for embeddings."""
