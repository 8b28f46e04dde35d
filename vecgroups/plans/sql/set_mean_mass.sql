SELECT set_id, count(w.id) AS n_vectors, count(*) - count(w.id) AS n_skipped,
       count(*) FILTER (list_min(w.vec) < 0) AS n_negative, avg(list_sum(w.vec)) AS mean_mass
FROM stored_vectors LEFT JOIN whole_vectors w USING (set_id, id)
GROUP BY set_id
