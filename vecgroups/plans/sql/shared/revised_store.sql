-- The stored rows after the winning revisions.
WITH winners AS (
    SELECT *
    FROM vector_revisions
    WHERE deleted OR (len(vec) > 0 AND list_count(vec) = len(vec))
    QUALIFY row_number() OVER (PARTITION BY set_id, id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT set_id, id, vec, revision_id FROM winners WHERE NOT deleted
UNION ALL
SELECT set_id, id, vec, NULL FROM stored_vectors ANTI JOIN winners USING (set_id, id)
