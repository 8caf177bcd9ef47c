"""NumPy kernels that Spark tasks run on batches of time series."""
