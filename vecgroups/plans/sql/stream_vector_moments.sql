-- vectors: feed_vectors
SELECT set_id, id, m.n::INTEGER AS n, m.total::BIGINT AS total, m.total::DOUBLE / m.n AS mean,
       spread::DOUBLE / (m.n * m.n) AS variance
FROM moments m
