-- vectors: whole_vectors
SELECT set_id, id, partner1, partner2, variance
FROM (
    SELECT set_id, exact_order, variance, unnest([id1, id2, id3]) AS id,
           unnest([id2, id1, id1]) AS partner1, unnest([id3, id3, id2]) AS partner2
    FROM triples
)
QUALIFY row_number() OVER (PARTITION BY set_id, id ORDER BY exact_order, partner1, partner2) = 1
