SELECT entry_id,
       CASE WHEN id_a IS NULL OR id_b IS NULL OR id_c IS NULL THEN 'incomplete'
            WHEN len(list_distinct([id_a, id_b, id_c])) < 3 THEN 'repeated'
            WHEN (SELECT count(*) FROM stored_vectors WHERE set_id = e.set_id AND id IN (id_a, id_b, id_c)) < 3
                THEN 'unknown'
            WHEN (SELECT count(*) FROM whole_vectors WHERE set_id = e.set_id AND id IN (id_a, id_b, id_c)) < 3
                THEN 'broken'
            WHEN mean IS NULL THEN 'uneven'
            ELSE 'ok'
       END AS status,
       mean, variance
FROM listed_triples e
LEFT JOIN (
    SELECT entry_id, sum(z)::DOUBLE / n AS mean, (n * sum(z * z) - sum(z) * sum(z))::DOUBLE / (n * n) AS variance
    FROM listed_elements
    GROUP BY entry_id, n
) USING (entry_id)
