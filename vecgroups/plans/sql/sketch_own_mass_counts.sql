-- vectors: non_negative_vectors
SELECT set_id,
       count(*) FILTER (100 * sketch_spread <= 100 * 400 * nn + n * total * total) AS n_low,
       count(*) FILTER (100 * sketch_spread >= 100 * 200000 * nn + n * total * total) AS n_high
FROM (SELECT DISTINCT set_id, 'affine' AS family, 272 AS width FROM stored_vectors)
LEFT JOIN sketch_triples USING (set_id, family, width)
GROUP BY set_id
