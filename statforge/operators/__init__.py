"""Reusable DataFrame operators; each takes a DataFrame and column names."""
