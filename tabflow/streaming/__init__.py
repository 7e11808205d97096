"""Restartable Structured Streaming jobs: manifest ingestion, live profiles
and scoring of arriving records."""
