"""Operators that prepare training text: filters, near-duplicate detection, tokens, packing, archives and search."""
