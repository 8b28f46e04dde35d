SELECT entry_id, event_day, sum(used)::BIGINT AS n_increments,
       (n * sum(z * z) - sum(z) * sum(z))::DOUBLE / n / n AS variance
FROM (
    SELECT entry_id, event_time::DATE AS event_day, n, pos, sum(amount) AS z, count(*) AS used
    FROM listed_triples JOIN valid_increments USING (set_id)
    WHERE id IN (id_a, id_b, id_c) AND id_a != id_b AND id_a != id_c AND id_b != id_c
      AND received_at <= event_time + INTERVAL 24 HOURS
    GROUP BY ALL
)
GROUP BY entry_id, event_day, n
