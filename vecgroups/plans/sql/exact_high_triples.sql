-- vectors: whole_vectors
SELECT set_id, id1, id2, id3, variance, spread >= 1000000 * nn AS reaches_million
FROM triples
WHERE spread >= 200000 * nn
