SELECT id AS vec_id, vec FROM embedding_vectors
