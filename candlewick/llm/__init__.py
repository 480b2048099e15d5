"""Operators for preparing text corpora: filtering, deduplication, tokenization and scoring of documents at scale."""
