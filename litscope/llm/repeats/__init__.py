"""Deduplication of line, word and byte sequences within and across documents."""
