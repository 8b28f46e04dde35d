-- vectors: whole_vectors
SELECT set_id, n_true, max(tried) FILTER (passes) AS epsilon, arg_max(reported, tried) FILTER (passes) AS n_reported
FROM (
    SELECT set_id, epsilon AS tried,
           count(*) FILTER (spread >= 200000 * nn) AS n_true,
           count(*) FILTER (net >= 200000 * net_scale) AS reported,
           10 * count(*) FILTER (spread >= 200000 * nn AND net >= 200000 * net_scale)
               >= 9 * greatest(n_true, reported) AS passes
    FROM sketch_triples
    WHERE family = 'affine'
    GROUP BY set_id, epsilon
)
WHERE n_true > 0
GROUP BY set_id, n_true
