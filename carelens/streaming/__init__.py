"""Structured Streaming ingest of landed deficiency pages."""
