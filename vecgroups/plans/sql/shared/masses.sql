-- Each set's number of vectors and the sum of all their elements.
SELECT set_id, count(*)::HUGEINT AS n_vectors, sum(total) AS mass FROM moments GROUP BY set_id
