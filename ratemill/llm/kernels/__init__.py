"""NumPy and Arrow kernels that process one bounded block of rows within a task. Spark handles the partitioning."""
