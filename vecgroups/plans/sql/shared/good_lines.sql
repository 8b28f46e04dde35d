-- The well-formed lines.
SELECT set_id, line_no, id, try_cast(tokens AS INTEGER[]) AS vec FROM judged_lines WHERE reason IS NULL
