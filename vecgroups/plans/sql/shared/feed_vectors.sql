-- The dense vectors that the increments add up to.
WITH added AS (
    SELECT set_id, id, pos, sum(amount) AS amount, count(*) AS n_increments FROM valid_increments GROUP BY ALL
), places AS (
    SELECT set_id, id, unnest(range(n)) AS pos FROM (SELECT DISTINCT set_id, id, n FROM valid_increments)
)
SELECT set_id, id, list(coalesce(amount, 0)::BIGINT ORDER BY pos) AS vec, sum(n_increments)::BIGINT AS n_increments
FROM places LEFT JOIN added USING (set_id, id, pos)
GROUP BY set_id, id
