-- vectors: feed_vectors
SELECT set_id,
       count(*) FILTER (net <= 400 * net_scale) AS n_low,
       count(*) FILTER (net >= 200000 * net_scale) AS n_high
FROM (SELECT DISTINCT set_id, 'affine' AS family, 272 AS width FROM valid_increments)
LEFT JOIN sketch_triples USING (set_id, family, width)
GROUP BY ALL
