-- The last well-formed line of each id.
SELECT set_id, id, max(line_no) AS line_no, arg_max(vec, line_no) AS vec, count(*) AS n_versions
FROM good_lines
GROUP BY set_id, id
