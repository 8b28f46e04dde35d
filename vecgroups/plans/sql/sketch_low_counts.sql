-- vectors: file_vectors
SELECT set_id, width, epsilon, count(*) FILTER (net <= 400 * net_scale) AS n_triples
FROM (SELECT DISTINCT set_id, family, width, epsilon FROM vector_lines, shapes)
LEFT JOIN sketch_triples USING (set_id, family, width, epsilon)
WHERE family = 'affine' AND width IN (2719, 272)
GROUP BY ALL
