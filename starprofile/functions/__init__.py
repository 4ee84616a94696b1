"""Column expressions, and the small NumPy routines that tasks run on their own rows."""
