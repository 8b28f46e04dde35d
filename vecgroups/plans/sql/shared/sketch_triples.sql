-- Every triple under every sketch. The estimate less the margin is exactly net / net_scale.
WITH by_row AS (
    SELECT set_id, family, width, id1, id2, list(4 * dot + squares1 + squares2 ORDER BY hash_row) AS w
    FROM sketch_pairs
    GROUP BY ALL
)
SELECT t.*, s.*,
       n * least(ab.w[1] + bc.w[1] + ac.w[1], ab.w[2] + bc.w[2] + ac.w[2], ab.w[3] + bc.w[3] + ac.w[3]) // 2
           - total * total AS sketch_spread,
       sketch_spread::DOUBLE / nn AS estimate,
       epsilon * (3 * mass::DOUBLE / n_vectors) ** 2 / n AS margin,
       sketch_spread * parts * n_vectors * n_vectors - 9 * mass * mass * n AS net,
       nn * parts * n_vectors * n_vectors AS net_scale
FROM triples t
JOIN masses m ON m.set_id = t.set_id
JOIN by_row ab ON ab.set_id = t.set_id AND ab.id1 = t.id1 AND ab.id2 = t.id2
JOIN by_row bc ON bc.set_id = t.set_id AND bc.id1 = t.id2 AND bc.id2 = t.id3
              AND bc.family = ab.family AND bc.width = ab.width
JOIN by_row ac ON ac.set_id = t.set_id AND ac.id1 = t.id1 AND ac.id2 = t.id3
              AND ac.family = ab.family AND ac.width = ab.width
JOIN shapes s ON s.family = ab.family AND s.width = ab.width
