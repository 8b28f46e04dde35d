-- vectors: whole_vectors
SELECT set_id, id, width, epsilon, self_product::DECIMAL(38, 0) AS self_product, estimate,
       spread::DOUBLE / (n * n) AS variance
FROM sketch_moments
