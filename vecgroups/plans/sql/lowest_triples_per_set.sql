-- vectors: whole_vectors
SELECT set_id, (row_number() OVER (PARTITION BY set_id ORDER BY exact_order, id1, id2, id3))::INTEGER AS place,
       id1, id2, id3, variance
FROM triples
QUALIFY place <= 10
