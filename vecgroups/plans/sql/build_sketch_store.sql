-- vectors: whole_vectors
SELECT set_id, id, hash_row, bucket, counter::BIGINT AS counter
FROM sketch_counters
WHERE family = 'affine' AND width = 272 AND counter != 0
