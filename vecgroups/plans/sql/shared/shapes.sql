-- The sketches that the jobs use. Epsilon is one over parts.
SELECT family, parts, 1 / parts AS epsilon, ceil(exp(1) * parts)::INTEGER AS width
FROM (VALUES ('affine', 10000), ('affine', 1000), ('affine', 500), ('affine', 100), ('prime', 100)) t(family, parts)
