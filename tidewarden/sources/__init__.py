"""Readers for raw sources: delimited and fixed-width text, documents, posts, stored formats."""
