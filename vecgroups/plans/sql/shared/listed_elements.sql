-- The elements of the sum of each entry that names three different whole vectors of one length.
SELECT entry_id, set_id, n, pos, sum(x) AS z
FROM (
    SELECT entry_id, set_id, n, unnest(range(n)) AS pos, unnest(vec) AS x
    FROM (
        SELECT entry_id, set_id, vec, len(vec) AS n
        FROM (SELECT entry_id, set_id, unnest(list_distinct([id_a, id_b, id_c])) AS id FROM listed_triples)
        JOIN whole_vectors USING (set_id, id)
        QUALIFY count(*) OVER (PARTITION BY entry_id, n) = 3
    )
)
GROUP BY ALL
