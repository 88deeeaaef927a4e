"""Operators that turn raw text into training data for language models.

Every operator takes and returns DataFrames. It reads only the columns listed in its docstring,
so other columns may have any name. Null text is treated as an empty string.
"""
