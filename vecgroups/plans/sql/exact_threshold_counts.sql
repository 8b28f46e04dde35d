-- vectors: file_vectors
SELECT set_id, tau, coalesce(n_triples, 0) AS n_triples
FROM (SELECT DISTINCT set_id, tau FROM vector_lines, low_taus) LEFT JOIN low_counts USING (set_id, tau)
