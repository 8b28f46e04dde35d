"""Readers for input tables and files, and writers for results, intermediate data and versioned tables."""
