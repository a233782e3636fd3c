"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator and the job that applies it to a whole table.
Operators take a DataFrame with any further columns and keep them.
"""
