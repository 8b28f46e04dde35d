-- Each set before and after the revisions, as two sets.
SELECT {'stored': set_id, 'revised': false} AS set_id, id, vec FROM whole_vectors
UNION ALL
SELECT {'stored': set_id, 'revised': true}, id, vec FROM revised_vectors
