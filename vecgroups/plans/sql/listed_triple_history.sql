WITH changes AS (
    SELECT set_id, id, vec, '-infinity'::TIMESTAMP AS since FROM whole_vectors
    UNION ALL
    SELECT set_id, id, if(deleted, NULL, vec), revised_at
    FROM vector_revisions
    WHERE deleted OR len(vec) > 0 AND list_count(vec) = len(vec)
    QUALIFY row_number() OVER (PARTITION BY set_id, id, revised_at ORDER BY revision_id DESC) = 1
), versions AS (
    SELECT *, lead(since, 1, 'infinity'::TIMESTAMP) OVER (PARTITION BY set_id, id ORDER BY since) AS until FROM changes
), states AS (
    SELECT entry_id, greatest(a.since, b.since, c.since) AS begins, least(a.until, b.until, c.until) AS ends,
           [x[1]::HUGEINT + x[2] + x[3] FOR x IN list_zip(a.vec, b.vec, c.vec)] AS z
    FROM listed_triples e
    JOIN versions a ON a.set_id = e.set_id AND a.id = id_a
    JOIN versions b ON b.set_id = e.set_id AND b.id = id_b AND len(b.vec) = len(a.vec)
    JOIN versions c ON c.set_id = e.set_id AND c.id = id_c AND len(c.vec) = len(a.vec)
    WHERE id_a != id_b AND id_a != id_c AND id_b != id_c AND begins < ends
), measured AS (
    SELECT entry_id, begins, ends, len(z)::HUGEINT * len(z) AS nn,
           len(z) * list_sum([x * x FOR x IN z]) - list_sum(z) * list_sum(z) AS spread
    FROM states
), marked AS (
    SELECT *, coalesce(lag(ends) OVER w != begins OR lag(spread) OVER w * nn != spread * lag(nn) OVER w, true) AS is_new
    FROM measured
    WINDOW w AS (PARTITION BY entry_id ORDER BY begins)
)
SELECT entry_id, period_no, nullif(min(begins), '-infinity') AS valid_from, nullif(max(ends), 'infinity') AS valid_to,
       min(spread::DOUBLE / nn) AS variance, bool_and(spread <= 410 * nn) AS is_low
FROM (SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY entry_id ORDER BY begins))::INTEGER AS period_no FROM marked)
GROUP BY entry_id, period_no
