-- The whole vectors without a negative element.
SELECT * FROM whole_vectors WHERE list_min(vec) >= 0
