WITH all_lines AS (
    SELECT set_id, count(*) AS seen, count(reason) AS refused,
           min(line_no) FILTER (reason IS NOT NULL) AS first_rejected
    FROM judged_lines
    GROUP BY set_id
), readable AS (
    SELECT set_id, count(DISTINCT id) AS ids, count(DISTINCT id) FILTER (copies > 1) AS repeated,
           count(DISTINCT len(vec)) AS lengths, max(len(vec)) AS length
    FROM (SELECT *, count(*) OVER (PARTITION BY set_id, id) AS copies FROM good_lines)
    GROUP BY set_id
)
SELECT set_id, coalesce(seen, 0) AS n_lines, coalesce(refused, 0) AS n_rejected, first_rejected,
       coalesce(ids, 0) AS n_ids, coalesce(repeated, 0) AS n_repeated_ids, coalesce(lengths, 0) AS n_lengths,
       n_rejected = 0 AND n_repeated_ids = 0 AND n_lengths = 1
           AND (declared_length IS NULL OR declared_length = length)
           AND (declared_count IS NULL OR declared_count = n_ids) AS accepted
FROM vector_sets LEFT JOIN all_lines USING (set_id) LEFT JOIN readable USING (set_id)
WHERE form = 'file'
