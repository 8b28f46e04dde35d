-- vectors: half_vectors
WITH halves AS (
    SELECT t.set_id.stored AS set_id, tau, id1, id2, id3,
           bool_or(NOT t.set_id.late AND spread <= tau * nn) AS early, bool_or(t.set_id.late AND spread <= tau * nn) AS late
    FROM triples t, low_taus
    GROUP BY ALL
)
SELECT set_id, tau, count(*) AS n_all, count(*) FILTER (early) AS n_early, count(*) FILTER (late) AS n_late,
       count(*) FILTER (early AND late) AS n_both, n_both / nullif(n_early, 0) AS hold_rate, n_late / n_all AS chance_rate
FROM halves
GROUP BY set_id, tau
