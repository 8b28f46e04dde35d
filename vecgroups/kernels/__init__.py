"""Numerical kernels that a Spark task runs on one bounded tile of vectors."""
