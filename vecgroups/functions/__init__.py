"""Column expressions for text parsing, vector arithmetic, statistical moments and sketch buckets."""
