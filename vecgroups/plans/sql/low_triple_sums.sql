-- vectors: whole_vectors
SELECT t.set_id, id1, id2, id3, [z[1]::BIGINT + z[2] + z[3] FOR z IN list_zip(a.vec, b.vec, c.vec)] AS summed,
       variance
FROM triples t
JOIN whole_vectors a ON a.set_id = t.set_id AND a.id = id1
JOIN whole_vectors b ON b.set_id = t.set_id AND b.id = id2
JOIN whole_vectors c ON c.set_id = t.set_id AND c.id = id3
WHERE spread <= 20 * nn
