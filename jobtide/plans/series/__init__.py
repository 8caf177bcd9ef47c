"""Monthly time series and their diagnostics."""
