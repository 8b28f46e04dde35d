-- The counters in use in the sketch of each such sum.
SELECT entry_id, set_id, n, hash_row, (a * pos + b) % 272 AS bucket, sum(z) AS counter
FROM listed_elements, hash_rows
GROUP BY ALL
