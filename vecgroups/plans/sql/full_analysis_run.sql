-- vectors: file_vectors
SELECT set_id, coalesce(n_vectors, 0)::BIGINT AS n_vectors,
       count(*) FILTER (spread <= 20 * nn) AS exact_20,
       count(*) FILTER (spread <= 410 * nn) AS exact_410,
       count(*) FILTER (net <= 400 * net_scale) AS sketch_low,
       count(*) FILTER (net >= 200000 * net_scale) AS sketch_high
FROM (SELECT DISTINCT set_id, 'affine' AS family, 272 AS width FROM vector_lines)
LEFT JOIN masses USING (set_id)
LEFT JOIN sketch_triples USING (set_id, family, width)
GROUP BY ALL
