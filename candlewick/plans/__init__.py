"""Composed jobs: the mart pipeline, ingestion, refreshes and reports."""
