"""Operators over profiles: each takes DataFrames and returns a lazy DataFrame."""
