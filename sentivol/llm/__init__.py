"""Operators that prepare text for training language models.

The modules stand on their own: each takes DataFrames and returns DataFrames,
and nothing else in the library depends on them.
"""
