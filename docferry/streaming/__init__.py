"""Streaming ingestion into collections, with one batch load per micro-batch."""
