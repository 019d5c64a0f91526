"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and a ``run_...(spark, data_dir)``
function that applies it to the whole table it is meant for. The operators read
only the columns they name, so further columns of the input never matter.
"""
