-- vectors: whole_vectors
WITH RECURSIVE links AS (
    SELECT DISTINCT set_id, unnest([id1, id2, id3]) AS id, unnest([id2, id3, id1]) AS other
    FROM triples
    WHERE spread <= 50 * nn
), reached AS (
    SELECT set_id, id, id AS other FROM whole_vectors
    UNION
    SELECT r.set_id, r.id, l.other FROM reached r JOIN links l ON l.set_id = r.set_id AND l.id = r.other
)
SELECT set_id, id, min(other) AS pool_id, count(*) AS pool_size FROM reached GROUP BY set_id, id
