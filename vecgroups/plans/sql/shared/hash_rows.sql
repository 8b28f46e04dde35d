-- Multiplier and addend of the hash of each sketch row.
SELECT * FROM (VALUES (0, 5195977, 7865687), (1, 2469413, 6801089), (2, 7006693, 9999991)) t(hash_row, a, b)
