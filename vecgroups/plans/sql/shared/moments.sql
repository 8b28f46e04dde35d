-- Each vector's sums. A spread is a variance times the squared length.
SELECT set_id, id, n, sum(x) AS total, sum(x * x) AS squares, n * squares - total * total AS spread
FROM elements
GROUP BY set_id, id, n
