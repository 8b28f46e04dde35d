-- Each valid increment once, with its vector's length.
SELECT DISTINCT i.*, s.declared_length AS n
FROM vector_increments i JOIN vector_sets s USING (set_id)
WHERE id IS NOT NULL AND amount IS NOT NULL AND pos >= 0 AND pos < s.declared_length
