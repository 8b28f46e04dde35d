-- vectors: whole_vectors
WITH asked AS (
    SELECT *,
           coalesce(side IN ('low', 'high') AND tau IS NOT NULL
               AND (approach = 'exact' OR (approach = 'sketch' AND epsilon > 0 AND epsilon < 1)), false) AS valid,
           if(valid AND approach = 'sketch', epsilon, 0) AS accuracy,
           -- An exact search is one with a sketch so wide that no positions share a counter.
           if(accuracy < 1e-18, 4e18, ceil(exp(1) / accuracy))::BIGINT AS width
    FROM search_requests
), counted AS (
    SELECT set_id, width, id, n, hash_row, (a * pos + b) % width AS bucket, sum(x) AS x
    FROM (SELECT DISTINCT set_id, width FROM asked WHERE valid) JOIN elements USING (set_id), hash_rows
    GROUP BY ALL
), products AS (
    SELECT set_id, width, n, id1, id2, total, list(weight ORDER BY hash_row) AS w
    FROM (
        SELECT set_id, width, n, hash_row, a.id AS id1, b.id AS id2, sum(a.x + b.x) AS total,
               sum(4 * a.x * b.x + a.x * a.x + b.x * b.x) AS weight
        FROM counted a JOIN counted b USING (set_id, width, n, hash_row, bucket)
        WHERE a.id < b.id
        GROUP BY ALL
    )
    GROUP BY ALL
), spreads AS (
    SELECT ab.set_id, ab.width, ab.n::HUGEINT AS n, (ab.total + bc.total + ac.total) // 2 AS summed,
           ab.n * least(ab.w[1] + bc.w[1] + ac.w[1], ab.w[2] + bc.w[2] + ac.w[2], ab.w[3] + bc.w[3] + ac.w[3]) // 2
               - summed * summed AS spread
    FROM products ab
    JOIN products bc ON bc.set_id = ab.set_id AND bc.width = ab.width AND bc.id1 = ab.id2
    JOIN products ac ON ac.set_id = ab.set_id AND ac.width = ab.width AND ac.id1 = ab.id1 AND ac.id2 = bc.id2
)
SELECT request_id, valid, if(valid, count(*) FILTER (if(side = 'low', over <= 0, over >= 0)), NULL) AS n_triples
FROM (
    SELECT request_id, valid, side,
           (spread - tau * n * n)::DOUBLE - accuracy * (3 * mass::DOUBLE / n_vectors) ** 2 * n AS over
    FROM asked LEFT JOIN masses USING (set_id) LEFT JOIN spreads USING (set_id, width)
)
GROUP BY request_id, valid
