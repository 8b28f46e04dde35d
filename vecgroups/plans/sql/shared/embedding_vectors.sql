-- The quantised embeddings, as one set.
SELECT 0 AS set_id, vec_id AS id, [try_cast(floor(x::DOUBLE * 1000) AS INTEGER) FOR x IN embedding] AS vec
FROM embeddings
WHERE len(vec) > 0 AND list_count(vec) = len(vec)
