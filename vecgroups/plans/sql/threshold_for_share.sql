-- vectors: whole_vectors
SELECT set_id, per_mille, arg_min(variance, so_far) AS tau, min(so_far) AS n_admitted
FROM (
    SELECT set_id, variance, count(*) OVER (PARTITION BY set_id ORDER BY exact_order) AS so_far,
           count(*) OVER (PARTITION BY set_id) AS n_all
    FROM triples
), (VALUES (1), (10), (500)) t(per_mille)
WHERE 1000 * so_far >= per_mille * n_all
GROUP BY set_id, per_mille
