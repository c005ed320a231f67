"""Column expressions, small DataFrame helpers and the NumPy routines that tasks run."""
