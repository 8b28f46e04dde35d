-- vectors: whole_vectors
SELECT entry_id, estimate, (3 * mass::DOUBLE / n_vectors) ** 2 / (100 * n) AS margin,
       100 * n_vectors * n_vectors * (spread - 400 * n * n) <= 9 * mass * mass * n AS is_low,
       100 * n_vectors * n_vectors * (spread - 200000 * n * n) >= 9 * mass * mass * n AS is_high
FROM listed_estimates JOIN masses USING (set_id)
