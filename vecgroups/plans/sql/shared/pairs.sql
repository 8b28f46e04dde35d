-- Every pair of one set and length.
SELECT set_id, n, a.id AS id1, b.id AS id2, sum(a.x * b.x) AS dot,
       sum(a.x) AS total1, sum(b.x) AS total2, sum(a.x * a.x) AS squares1, sum(b.x * b.x) AS squares2
FROM elements a JOIN elements b USING (set_id, n, pos)
WHERE a.id < b.id
GROUP BY ALL
