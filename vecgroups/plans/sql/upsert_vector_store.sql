SELECT set_id, id, vec, revision_id FROM revised_store
