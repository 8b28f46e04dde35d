-- vectors: whole_vectors
SELECT set_id, id, count(*) FILTER (spread <= 410 * nn) AS n_low, count(*) FILTER (spread >= 200000 * nn) AS n_high
FROM whole_vectors
LEFT JOIN (SELECT set_id, unnest([id1, id2, id3]) AS id, spread, nn FROM triples) USING (set_id, id)
GROUP BY set_id, id
