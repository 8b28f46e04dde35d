-- The variance estimate of each such sum.
SELECT entry_id, set_id, n, total, n * min(product) - total * total AS spread, spread::DOUBLE / (n * n) AS estimate
FROM (
    SELECT entry_id, set_id, n, hash_row, sum(counter) AS total, sum(counter * counter) AS product
    FROM listed_counters
    GROUP BY ALL
)
GROUP BY entry_id, set_id, n, total
