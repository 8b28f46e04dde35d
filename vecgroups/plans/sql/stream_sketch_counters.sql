SELECT set_id, id, hash_row, ((a * pos::BIGINT + b) % 272)::INTEGER AS bucket, sum(amount)::BIGINT AS counter
FROM valid_increments, hash_rows
GROUP BY ALL
HAVING sum(amount) != 0
