"""Reusable operators over DataFrames: relational, profiling, sampling, features, models, metrics."""
