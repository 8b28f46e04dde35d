-- vectors: whole_vectors
SELECT set_id, family, count(*) AS n_triples, avg(distance) AS mean_error, max(distance) AS max_error
FROM (SELECT *, abs(sketch_spread - spread)::DOUBLE / nn AS distance FROM sketch_triples WHERE width = 272)
GROUP BY set_id, family
