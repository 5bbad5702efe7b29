"""Column expressions composed of built-in Spark functions. None requires a Python worker on the executors."""
