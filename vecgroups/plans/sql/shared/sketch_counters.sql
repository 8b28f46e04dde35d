-- Every counter in use in every sketch of every vector.
SELECT set_id, id, n, family, width, hash_row,
       (if(family = 'prime', (a * pos + b) % 2147483647, a * pos + b) % width)::INTEGER AS bucket,
       sum(x) AS counter
FROM elements, hash_rows, shapes
GROUP BY ALL
