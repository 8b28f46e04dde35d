-- The number of triples up to each threshold, where it is not 0.
SELECT set_id, tau, count(*) AS n_triples FROM triples JOIN low_taus ON spread <= tau * nn GROUP BY ALL
