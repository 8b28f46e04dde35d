-- Every line with its id and the trimmed tokens of its list.
SELECT set_id, line_no, line, trimmed, split_part(trimmed, ',', 1) AS id,
       list_transform(
           string_split(split_part(trimmed, ',', 2), ';'),
           lambda token: regexp_replace(token, '^[[:space:]]+|[[:space:]]+$', '', 'g')
       ) AS tokens
FROM (SELECT *, regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed FROM vector_lines)
