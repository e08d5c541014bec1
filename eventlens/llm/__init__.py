"""Operators for preparing text corpora: duplicates, quality, safety, language, tokens and search."""
