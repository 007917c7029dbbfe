"""NumPy kernels that run inside Spark tasks, on one Arrow batch or one bounded group at a time."""
