"""End-to-end queries: each takes DataFrames and parameters and returns a DataFrame."""
