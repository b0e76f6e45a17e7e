"""Assign fraud labels to payments from files, from raw lines or incrementally per batch."""
