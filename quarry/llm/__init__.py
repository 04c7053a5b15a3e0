"""Operators that prepare text collections for language-model training.

Each module holds one operator with its query: the operator takes and returns DataFrames, the
query ``(spark, data_dir) -> DataFrame`` applies it to a whole table with production parameters.
"""
