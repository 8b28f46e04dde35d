-- vectors: revised_vectors
SELECT set_id, tau, coalesce(n_triples, 0) AS n_triples
FROM (SELECT * FROM (SELECT set_id FROM stored_vectors UNION SELECT set_id FROM vector_revisions), low_taus)
LEFT JOIN low_counts USING (set_id, tau)
