"""Preparing text corpora for training language models: filters, deduplication, extraction, scoring, mixing and packing."""
