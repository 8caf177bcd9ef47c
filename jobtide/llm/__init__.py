"""Operators that turn a large text corpus into training data. Nothing else in the library depends on them."""
