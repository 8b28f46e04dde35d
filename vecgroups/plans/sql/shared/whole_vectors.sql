-- The stored vectors that are not null, not empty and hold no null.
SELECT set_id, id, vec FROM stored_vectors WHERE len(vec) > 0 AND list_count(vec) = len(vec)
