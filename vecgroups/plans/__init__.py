"""End-to-end jobs, from input tables or files to results.

Every job takes a SparkSession and a ``data_dir`` containing the tables defined in
:mod:`vecgroups.sources.tables`, and returns a DataFrame. Jobs that read only raw lines also accept
a path to plain vector files. Jobs that write output take an ``output_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``. All other parameters are keyword arguments.

A *triple* is three equal-length vectors from the same set, with ``id1 < id2 < id3``. Its *variance* is the
population variance of their element-wise sum, and variance thresholds are inclusive. A listed entry
*has a sum* if it references three distinct vectors of equal length. Invalid vectors (null, empty or
containing a null) are excluded from all searches.
"""
