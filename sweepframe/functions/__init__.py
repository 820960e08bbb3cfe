"""Column expressions shared by the jobs: number parsing, labels, rounding, JSON text."""
