-- The products of the sketch rows of every pair.
SELECT set_id, family, width, hash_row, a.id AS id1, b.id AS id2, sum(a.counter * b.counter) AS dot,
       sum(a.counter * a.counter) AS squares1, sum(b.counter * b.counter) AS squares2
FROM sketch_counters a JOIN sketch_counters b USING (set_id, n, family, width, hash_row, bucket)
WHERE a.id < b.id
GROUP BY ALL
