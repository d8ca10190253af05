"""Column expressions and NumPy helpers for processing Arrow batches within a task."""
