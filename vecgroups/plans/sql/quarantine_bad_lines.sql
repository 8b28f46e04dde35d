SELECT set_id, line_no, reason,
       CASE reason WHEN 'bad_token' THEN first_bad WHEN 'out_of_range' THEN first_large END AS token_no, line
FROM judged_lines
WHERE reason IS NOT NULL
