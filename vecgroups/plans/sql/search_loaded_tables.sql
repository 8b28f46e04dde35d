-- vectors: loaded_vectors
SELECT s.set_id.source AS source, s.set_id.loaded AS set_id, tau, n_vectors, coalesce(n_triples, 0) AS n_triples
FROM (SELECT set_id, tau, count(*) AS n_vectors FROM vectors, low_taus GROUP BY ALL) s
LEFT JOIN low_counts USING (set_id, tau)
