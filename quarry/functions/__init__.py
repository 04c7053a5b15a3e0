"""Column functions: lenient casts, text cleaning and tokens, hash buckets."""
