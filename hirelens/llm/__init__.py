"""Operators that prepare large text collections for language-model training.

Each module holds one operator and the job that applies it to stored tables.
"""
