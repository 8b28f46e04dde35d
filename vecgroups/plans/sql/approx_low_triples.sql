-- vectors: whole_vectors
SELECT set_id, id1, id2, id3, variance FROM triples WHERE spread <= 50 * nn
