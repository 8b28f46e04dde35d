-- vectors: file_vectors
SELECT set_id, id1, id2, id3, variance, spread <= 20 * nn AS within_20 FROM triples WHERE spread <= 410 * nn
