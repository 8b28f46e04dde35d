-- vectors: whole_vectors
SELECT set_id, id1, id2, p.n::INTEGER AS n, p.dot::DECIMAL(38, 0) AS dot,
       (total1 * total2)::DOUBLE / (p.n * p.n) AS mean_product, 2 * p.dot::DOUBLE / p.n AS cross_term
FROM pairs p
