"""Data quality checks for raw files, bronze rows and code dictionaries."""
