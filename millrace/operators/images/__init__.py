"""Decoding, scoring and training on DataFrames of grayscale images."""
