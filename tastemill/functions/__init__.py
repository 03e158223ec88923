"""Column expressions and small NumPy helpers that run inside tasks."""
