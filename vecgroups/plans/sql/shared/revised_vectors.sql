-- The whole vectors after the revisions.
SELECT set_id, id, vec FROM revised_store WHERE len(vec) > 0 AND list_count(vec) = len(vec)
