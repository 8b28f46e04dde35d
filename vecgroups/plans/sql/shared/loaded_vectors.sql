-- What the CSV loader, the summing loader and the feed loader save, with each source's sets apart.
WITH csv AS (
    SELECT set_id, line_no, fields[1] AS id,
           try_cast([regexp_extract(t, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
               FOR t IN string_split(fields[2], ';')] AS INTEGER[]) AS vec
    FROM csv_fields
    WHERE id != '' AND list_count(vec) = len(vec)
), cells AS (
    SELECT set_id, id, n, pos, sum(x)::BIGINT AS total
    FROM (SELECT set_id, id, len(vec) AS n, unnest(range(len(vec))) AS pos, unnest(vec) AS x FROM good_lines)
    GROUP BY ALL
)
SELECT {'source': source, 'loaded': set_id} AS set_id, id, vec
FROM (
    SELECT 'csv' AS source, set_id, id, max_by(vec, line_no)::BIGINT[] AS vec FROM csv GROUP BY set_id, id
    UNION ALL
    -- One id may have a sum of each length.
    SELECT 'summed', set_id, n || ',' || id, list(total ORDER BY pos) FROM cells GROUP BY set_id, id, n
    UNION ALL
    SELECT 'feed', set_id, id, vec FROM feed_vectors
)
