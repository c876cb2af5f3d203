"""Operators Spark does not offer as one call: gap-free numbering, top-k, upserts."""
