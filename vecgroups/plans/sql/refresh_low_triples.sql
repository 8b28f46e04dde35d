-- vectors: old_and_new_vectors
WITH low AS (
    SELECT t.set_id.stored AS set_id, t.set_id.revised AS revised, id1, id2, id3, variance, exact_order
    FROM triples t
    WHERE spread <= 410 * nn
)
SELECT set_id, id1, id2, id3,
       CASE WHEN a.variance IS NULL THEN 'added' WHEN b.variance IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.variance AS old_variance, b.variance AS new_variance
FROM (SELECT * FROM low WHERE NOT revised) a
FULL JOIN (SELECT * FROM low WHERE revised) b USING (set_id, id1, id2, id3)
WHERE a.exact_order IS DISTINCT FROM b.exact_order
