-- Every triple of one set and length. Its exact variance is spread / nn, and sorts as exact_order.
SELECT *, spread::DOUBLE / nn AS variance,
       {'whole': spread // nn, 'rest': spread % nn * 100000000000000000000 // nn} AS exact_order
FROM (
    SELECT ab.set_id, ab.n, ab.n::HUGEINT * ab.n AS nn, ab.id1, ab.id2, bc.id2 AS id3,
           ab.total1 + ab.total2 + bc.total2 AS total,
           ab.n * (ab.squares1 + ab.squares2 + bc.squares2 + 2 * (ab.dot + bc.dot + ac.dot))
               - total * total AS spread
    FROM pairs ab
    JOIN pairs bc ON bc.set_id = ab.set_id AND bc.id1 = ab.id2
    JOIN pairs ac ON ac.set_id = ab.set_id AND ac.id1 = ab.id1 AND ac.id2 = bc.id2
)
