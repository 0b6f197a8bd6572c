"""Operators that turn raw text into training data: filter, deduplicate, decontaminate and tokenise.

Nothing else in the library depends on this package.
"""
