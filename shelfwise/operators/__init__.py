"""The analyses: each function maps DataFrames and Params to a lazy DataFrame."""
