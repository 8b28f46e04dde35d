SELECT entry_id, id,
       (n * sum(x * z) - sum(x) * sum(z))::DOUBLE / (n * n) AS contribution,
       (n * sum(z * z) - sum(z) * sum(z))::DOUBLE / (n * n) AS variance
FROM (
    SELECT entry_id, id, unnest(range(len(vec))) AS pos, unnest(vec)::HUGEINT AS x
    FROM (SELECT entry_id, set_id, unnest([id_a, id_b, id_c]) AS id FROM listed_triples)
    JOIN whole_vectors USING (set_id, id)
)
JOIN listed_elements USING (entry_id, pos)
GROUP BY entry_id, id, n
