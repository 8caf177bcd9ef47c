"""Code workbooks, JSON dictionaries and decoding."""
