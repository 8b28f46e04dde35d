-- vectors: whole_vectors
SELECT set_id, if(spread < nn, 0, length(bin(spread // nn)))::INTEGER AS bin, count(*) AS n_triples,
       min(variance) AS min_variance, max(variance) AS max_variance
FROM triples
GROUP BY ALL
