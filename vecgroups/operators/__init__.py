"""Transformations from DataFrames of lines, vectors or requests to DataFrames of results."""
