-- vectors: non_negative_vectors
SELECT set_id, id1, id2, least_dot::DECIMAL(38, 0) AS dot_estimate, p.dot::DECIMAL(38, 0) AS dot,
       100 * (least_dot - p.dot) <= total1 * total2 AS within_bound
FROM pairs p
JOIN (
    SELECT set_id, id1, id2, min(dot) AS least_dot
    FROM sketch_pairs
    WHERE family = 'affine' AND width = 272
    GROUP BY ALL
) USING (set_id, id1, id2)
