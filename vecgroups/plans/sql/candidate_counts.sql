SELECT set_id, len(vec)::INTEGER AS n, count(*) AS n_vectors, n_vectors * (n_vectors - 1) // 2 AS n_pairs,
       n_pairs * (n_vectors - 2) // 3 AS n_triples
FROM whole_vectors
GROUP BY set_id, n
