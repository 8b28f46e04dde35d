-- Each vector's own estimate from each affine sketch.
SELECT set_id, id, n, width, epsilon, total, squares, spread, self_product,
       (n * self_product - total * total)::DOUBLE / (n * n) AS estimate
FROM (
    SELECT set_id, id, family, width, min(product) AS self_product
    FROM (
        SELECT set_id, id, family, width, hash_row, sum(counter * counter) AS product
        FROM sketch_counters
        GROUP BY ALL
    )
    GROUP BY ALL
)
JOIN moments USING (set_id, id)
JOIN shapes USING (family, width)
WHERE family = 'affine'
