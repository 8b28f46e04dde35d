-- Every line with the reason for rejecting it, if there is one.
SELECT *,
       CASE WHEN coalesce(trimmed, '') = '' THEN 'blank'
            WHEN NOT contains(trimmed, ',') THEN 'no_list'
            WHEN id = '' THEN 'no_id'
            WHEN first_bad IS NOT NULL THEN 'bad_token'
            WHEN first_large IS NOT NULL THEN 'out_of_range'
       END AS reason
FROM (
    SELECT *,
           list_position([regexp_full_match(t, '[+-]?[0-9]+') FOR t IN tokens], false) - 1 AS first_bad,
           list_position([try_cast(t AS INTEGER) IS NULL FOR t IN tokens], true) - 1 AS first_large
    FROM split_lines
)
