"""Readers and writers: file trees, archives, delimited text, workbooks, JSON, Parquet and the catalog."""
