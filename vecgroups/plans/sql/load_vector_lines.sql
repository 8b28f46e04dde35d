SELECT set_id, id, line_no, vec FROM file_vectors
