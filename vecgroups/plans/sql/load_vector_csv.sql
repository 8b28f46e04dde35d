SELECT set_id, id, try_cast(tokens AS INTEGER[]) AS vec
FROM (
    SELECT set_id, fields[1] AS id,
           [regexp_extract(t, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
               FOR t IN string_split(fields[2], ';')] AS tokens
    FROM csv_fields
)
WHERE id != '' AND list_count(vec) = len(vec)
