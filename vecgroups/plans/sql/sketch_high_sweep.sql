-- vectors: file_vectors
SELECT set_id, width, tau, epsilon, count(*) FILTER (net >= tau * net_scale) AS n_triples
FROM (SELECT DISTINCT set_id, family, width, epsilon, unnest([200000, 1000000]) AS tau FROM vector_lines, shapes)
LEFT JOIN sketch_triples USING (set_id, family, width, epsilon)
WHERE family = 'affine'
GROUP BY ALL
