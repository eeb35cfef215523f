"""Operators that prepare large text corpora: filters, deduplication, mixing and packing."""
