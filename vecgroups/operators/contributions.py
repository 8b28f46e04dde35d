"""Compute each member's contribution to the variance of a listed triple's sum.

For ``z = a + b + c``, ``variance(z) = cov(a, z) + cov(b, z) + cov(c, z)``. A member whose covariance
with the sum is negative offsets the others; the one with the largest covariance is the first to replace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, size, struct, transform

from vecgroups.functions.vectors import add_vectors, dot_product, element_sum
from vecgroups.operators.listed import explode_members, has_three_distinct_ids
from vecgroups.operators.skew import salted_join


def member_contributions(entries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``entry_id, id, contribution, variance`` per member, for entries of three distinct equal-length vectors.

    An entry's contributions sum to its ``variance``. Arithmetic is exact until the final division.
    """

    def scaled_covariance(vec: Column) -> Column:
        """Return the covariance of ``vec`` with the sum, scaled by ``n**2`` to make it an integer."""
        return col("n") * dot_product(vec, col("summed")) - element_sum(vec) * col(
            "total"
        )

    members = entries.filter(has_three_distinct_ids()).select(
        "entry_id", "set_id", explode_members()
    )
    return (
        salted_join(members, vectors, ["set_id", "id"], identity=["entry_id"])
        .groupBy("entry_id", size("vec").alias("n"))
        .agg(collect_list(struct("id", "vec")).alias("members"))
        .filter("size(members) = 3")
        .withColumn(
            "summed", add_vectors(*(col("members")[i]["vec"] for i in range(3)))
        )
        .withColumn("total", element_sum(col("summed")))
        .withColumn("spreads", transform("members.vec", scaled_covariance))
        .select(
            "entry_id", "n", "spreads", posexplode("members.id").alias("place", "id")
        )
        .selectExpr(
            "entry_id",
            "id",
            "double(spreads[place]) / pow(n, 2) AS contribution",
            "double(spreads[0] + spreads[1] + spreads[2]) / pow(n, 2) AS variance",
        )
    )
