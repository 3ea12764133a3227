"""Operators that prepare text for training language models: scans, filters, deduplication, mixing and token files."""
