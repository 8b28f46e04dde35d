-- vectors: whole_vectors
SELECT entry_id, best_id, variance
FROM (SELECT *, least(id_a, id_b) AS lower_id, greatest(id_a, id_b) AS higher_id FROM listed_triples)
LEFT JOIN (
    SELECT set_id, exact_order, variance, unnest([id1, id2, id3]) AS best_id,
           unnest([id2, id1, id1]) AS lower_id, unnest([id3, id3, id2]) AS higher_id
    FROM triples
) USING (set_id, lower_id, higher_id)
WHERE id_c IS NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY exact_order, best_id) = 1
