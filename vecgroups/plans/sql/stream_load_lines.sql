SELECT set_id, id, line_no, vec, n_versions FROM file_vectors
