SELECT set_id, id, id || ',' || array_to_string(vec, ';') AS line
FROM whole_vectors
WHERE id != '' AND NOT regexp_matches(id, '^[[:space:]]|[,"\r\n]')
