"""Summary statistics per vector and per set.

Vectors are exploded and aggregated instead of reduced with higher-order functions. This keeps execution
in whole-stage codegen, and partial aggregation leaves one narrow row per key to shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    posexplode,
    posexplode_outer,
    size,
    try_divide,
    when,
)

from vecgroups.functions.moments import (
    combinations,
    exact_sum,
    exact_sum_of_squares,
    mean_from_sum,
    variance_from_sums,
)
from vecgroups.functions.vectors import has_negative, is_valid_vector


def moments(vectors: DataFrame, keys: Sequence[str] = ("set_id", "id")) -> DataFrame:
    """Compute ``n, total, sum_squares, mean, variance`` for each valid vector; ``keys`` must be unique per vector."""
    element = col("element")
    n = col("n")
    total = col("total")
    return (
        vectors.select(*keys, explode("vec").alias("element"))
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n"),
            F.sum(element).alias("total"),
            exact_sum_of_squares(element).alias("sum_squares"),
        )
        .withColumns(
            {
                "mean": mean_from_sum(total, n),
                "variance": variance_from_sums(total, col("sum_squares"), n),
            }
        )
    )


def aggregate_masses(
    vectors: DataFrame, keys: Sequence[str], **count_conditions: Column
) -> DataFrame:
    """Aggregate valid vectors by key into their count (``n_vectors``) and the sum of their elements (``mass``).

    Each of the ``count_conditions`` adds a column counting the vectors that satisfy it.
    """
    is_first = col("place") == 0
    return (
        vectors.select("*", posexplode("vec").alias("place", "element"))
        .groupBy(*keys)
        .agg(
            count_if(is_first).alias("n_vectors"),
            exact_sum(col("element")).alias("mass"),
            *(
                count_if(is_first & condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )


def mass_profile(stored_vectors: DataFrame) -> DataFrame:
    """Count each set's valid vectors, invalid vectors and valid vectors with a negative element.

    ``mean_mass`` is the mean element sum of the valid vectors.
    """
    vec, is_first = col("vec"), col("pos") == 0
    return (
        stored_vectors.select("set_id", when(is_valid_vector(vec), vec).alias("vec"))
        .withColumn("negative", has_negative(vec))
        .select("set_id", "negative", posexplode_outer(vec).alias("pos", "element"))
        .groupBy("set_id")
        .agg(
            count_if(is_first).alias("n_vectors"),
            count_if(col("pos").isNull()).alias("n_skipped"),
            count_if(is_first & col("negative")).alias("n_negative"),
            try_divide(
                exact_sum(col("element")).cast("double"), count_if(is_first)
            ).alias("mean_mass"),
        )
    )


def group_sizes(vectors: DataFrame) -> DataFrame:
    """Count the vectors, pairs and triples for each set and vector length."""
    count = col("n_vectors")
    return (
        vectors.groupBy("set_id", size("vec").alias("n"))
        .agg(F.count("*").alias("n_vectors"))
        .withColumns(
            {"n_pairs": combinations(count, 2), "n_triples": combinations(count, 3)}
        )
    )
