SELECT set_id, field_no::INTEGER AS field_no,
       CASE WHEN bool_and(is_integer AND try_cast(field AS INTEGER) IS NOT NULL) FILTER (filled) THEN 'int'
            WHEN bool_and(is_integer AND try_cast(field AS BIGINT) IS NOT NULL) FILTER (filled) THEN 'bigint'
            WHEN bool_and(is_number) FILTER (filled) THEN 'double'
            ELSE 'string'
       END AS field_type,
       count(*) FILTER (filled) AS n_values
FROM (
    SELECT *, field != '' AS filled, regexp_full_match(field, '[+-]?[0-9]+') AS is_integer,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM (SELECT set_id, unnest(range(len(fields))) AS field_no, unnest(fields) AS field FROM csv_fields)
)
GROUP BY set_id, field_no
