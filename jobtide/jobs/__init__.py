"""Idempotent batch jobs that move data between data lake zones."""
