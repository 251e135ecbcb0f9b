"""Operators that turn a raw text corpus into training data for language models.

See `corpus` for their shared input and output contract. Nothing else in the library depends on this package.
"""
