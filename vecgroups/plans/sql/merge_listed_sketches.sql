SELECT entry_id, hash_row, list(coalesce(counter, 0)::BIGINT ORDER BY bucket) AS counters
FROM (SELECT *, unnest(range(272)) AS bucket FROM (SELECT DISTINCT entry_id, hash_row FROM listed_counters))
LEFT JOIN listed_counters USING (entry_id, hash_row, bucket)
GROUP BY entry_id, hash_row
