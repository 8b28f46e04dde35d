-- vectors: whole_vectors
WITH slopes AS (
    SELECT n, coalesce(sum(excess * squared_mean) / nullif(sum(squared_mean ** 2), 0), 0) AS slope
    FROM (
        SELECT n, (self_product - squares)::DOUBLE / n AS excess, (total::DOUBLE / n) ** 2 AS squared_mean
        FROM sketch_moments
        WHERE width = 272
    )
    GROUP BY n
)
SELECT entry_id, e.n::INTEGER AS n, estimate, slope, estimate - slope * (total::DOUBLE / e.n) ** 2 AS corrected
FROM listed_estimates e JOIN slopes USING (n)
