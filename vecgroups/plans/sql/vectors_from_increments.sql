SELECT set_id, id, vec, n_increments FROM feed_vectors
