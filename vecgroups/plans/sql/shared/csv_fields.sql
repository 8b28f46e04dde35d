-- The fields of every line that is not blank, without their enclosing quotes.
SELECT set_id, line_no, [regexp_replace(f, '^"(.*)"$', '\1', 's') FOR f IN quoted] AS fields
FROM (
    SELECT set_id, line_no, regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("[^"]*"|[^,]*),', 1) AS quoted
    FROM vector_lines
    WHERE NOT regexp_full_match(line, '[[:space:]]*')
)
