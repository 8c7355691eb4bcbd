"""Column expressions shared by the jobs (codes, rounding, report text)."""
