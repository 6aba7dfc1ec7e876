"""Whole jobs: each reads a folder of tables and returns the result as a DataFrame."""
