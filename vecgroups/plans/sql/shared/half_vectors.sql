-- The early and the late halves of the vectors of each set and length, as two sets.
SELECT {'stored': set_id, 'length': len(vec), 'late': late} AS set_id, id,
       if(late, vec[len(vec) // 2 + 1:], vec[:len(vec) // 2]) AS vec
FROM whole_vectors, (VALUES (false), (true)) sides(late)
WHERE len(vec) >= 4
