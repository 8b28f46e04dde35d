-- One row for each element.
SELECT set_id, id, len(vec) AS n, unnest(range(len(vec))) AS pos, unnest(vec)::HUGEINT AS x FROM vectors
