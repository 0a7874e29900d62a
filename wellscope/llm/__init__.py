"""Operators for preparing text corpora, web pages and embeddings as training data."""
