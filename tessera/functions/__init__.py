"""Reusable column expressions and distributed scan helpers."""
