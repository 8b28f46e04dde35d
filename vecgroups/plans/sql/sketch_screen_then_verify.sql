-- vectors: non_negative_vectors
SELECT set_id, id1, id2, id3, estimate, variance, spread >= 1000000 * nn AS confirmed
FROM sketch_triples
WHERE family = 'affine' AND width = 272 AND sketch_spread >= 1000000 * nn
