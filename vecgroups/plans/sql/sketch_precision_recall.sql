-- vectors: whole_vectors
SELECT tau, width, epsilon,
       count(*) FILTER (is_true) AS n_true,
       count(*) FILTER (is_reported) AS n_reported,
       count(*) FILTER (is_true AND is_reported) AS n_both,
       n_both / nullif(n_reported, 0) AS precision_rate,
       n_both / nullif(n_true, 0) AS recall_rate
FROM (
    SELECT tau, width, epsilon,
           if(tau = 400, spread <= tau * nn, spread >= tau * nn) AS is_true,
           if(tau = 400, net <= tau * net_scale, net >= tau * net_scale) AS is_reported
    FROM (SELECT family, width, epsilon, unnest([400, 200000, 1000000]) AS tau FROM shapes)
    LEFT JOIN sketch_triples USING (family, width, epsilon)
    WHERE family = 'affine'
)
GROUP BY tau, width, epsilon
