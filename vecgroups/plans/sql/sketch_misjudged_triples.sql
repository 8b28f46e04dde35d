-- vectors: whole_vectors
SELECT set_id, id1, id2, id3, if(spread >= 200000 * nn, 'missed', 'false_alarm') AS error,
       estimate, 200000 + margin AS cutoff, variance
FROM sketch_triples
WHERE family = 'affine' AND width = 272 AND (spread >= 200000 * nn) != (net >= 200000 * net_scale)
