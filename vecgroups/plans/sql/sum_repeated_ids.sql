SELECT set_id, id, n::INTEGER AS n, n_lines, list(total ORDER BY pos) AS vec
FROM (
    SELECT set_id, id, n, pos, sum(x)::BIGINT AS total, count(*) AS n_lines
    FROM (SELECT set_id, id, len(vec) AS n, unnest(range(len(vec))) AS pos, unnest(vec) AS x FROM good_lines)
    GROUP BY ALL
)
GROUP BY ALL
