"""Typed, deduplicated views of each source."""
