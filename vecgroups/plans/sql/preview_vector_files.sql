SELECT set_id, line_no, id, vec
FROM good_lines
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY line_no) <= 10
