"""Mix the sources of a corpus according to target weights and distribute them across shuffled shards.

Each source's documents are shuffled and repeated up to the epoch limit to form a word stream.
The stream is truncated to the source's target word count and split into fixed-size blocks, which a
splitting tree assigns to shards. Planning runs on narrow metadata rows that exclude the document text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    regexp_count,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from vecgroups.functions.columns import unique_column_name
from vecgroups.llm.splitting_tree import assign_blocks_to_shards
from vecgroups.llm.texts import clean_text_column
from vecgroups.llm.words import WORD_PATTERN
from vecgroups.operators.skew import lookup_join, salted_join
from vecgroups.sources.workspace import settle, checkpoint_with_metrics, tidy_step

MAX_SOURCES = 100_000
# Duplicate rows stay contiguous in the stream, in buckets of at most this many rows.
ROWS_PER_BUCKET = 64

Sources = Sequence[str | None]
Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a dataset mix.

    ``weights`` is a mapping, or a function that builds one from the sources (in code-point order,
    nulls last). Sources without a weight are excluded. The target word count is ``share`` times that
    of the corpus, with each source capped at ``max_epochs`` epochs.
    """

    weights: Weights | Callable[[Sources], Weights]
    share: float = 1
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks) < 1
            or min(self.share, self.seed) < 0
        ):
            raise ValueError(
                "epochs, block size and shard size must be positive, and share and seed not negative"
            )


def cyclic_weight_schedule(*weights: float) -> Callable[[Sources], Weights]:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if min(weights, default=0) < 0:
        raise ValueError("a weight is negative")
    weights, allocations = [Fraction(weight) for weight in weights], [
        Fraction(0)
    ] * len(sizes)
    remaining_weight = sum(weights)
    for _, i in sorted(
        (sizes[i] / weight, i) for i, weight in enumerate(weights) if weight
    ):
        allocations[i] = min(
            total * weights[i] / remaining_weight, Fraction(max_epochs * sizes[i])
        )
        total = total - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


class DatasetMix:
    """A weighted mix of ``docs``, deterministic for a given recipe and seed regardless of row order or partitioning.

    A document's size is its word count, split on ASCII whitespace. Null or empty texts have size 0 and
    are never sampled; long texts span multiple blocks. A null source is treated as a separate source.
    Duplicate rows count as separate documents, and ids may be null or non-unique. Empty input produces
    an empty mix. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        recipe: Recipe,
        id_column: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        self._docs = docs
        self._recipe = recipe
        self._id_column = id_column
        self._key = _row_digest(docs, text)
        metadata = docs.select(
            self._key.alias("key"),
            col(id_column).alias("id"),
            make_valid_utf8(col(source).cast("string")).alias("source"),
            regexp_count(clean_text_column(text), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
        with tidy_step(docs.sparkSession) as retain:
            distinct_df = metadata.groupBy(metadata.columns).agg(
                count("*").alias("n_copies")
            )
            distinct_df, metrics = checkpoint_with_metrics(
                distinct_df, most_copies=F.max("n_copies")
            )
            self.sources = _plan_sources(distinct_df, recipe)
            plan_df = broadcast(
                docs.sparkSession.createDataFrame(self.sources).withColumnRenamed(
                    "source", "name"
                )
            )
            plan_df = distinct_df.join(
                plan_df, col("source").eqNullSafe(col("name"))
            ).drop("name")
            self._rows = retain(settle(_with_stream_offsets(plan_df, recipe.seed)))
        self._has_repeats = metrics["most_copies"] > 1
        block_counts = self.sources["n_blocks"].to_pylist()
        self.n_shards = max(1, -(-sum(block_counts) // recipe.shard_blocks))
        self._blocks = assign_blocks_to_shards(
            docs.sparkSession, block_counts, self.n_shards, recipe.seed
        )

    def spans(self) -> DataFrame:
        """Return the mix as per-block document spans of ``n_words`` words starting at ``first_word``.

        Each source contributes exactly its rounded target. Read each ``shard`` ordered by block
        ``position``, then ``start``. ``epoch`` identifies the repetition of the document a span belongs to.
        """
        return (
            self._spans().drop("key", "copy").withColumnRenamed("id", self._id_column)
        )

    def report(self) -> DataFrame:
        """Return each row's id, ``size``, sampled word count (``taken``), ``source``, ``source_size`` and ``target``."""
        sampled_counts = (
            self._spans().groupBy("key", "copy").agg(F.sum("n_words").alias("taken"))
        )
        report_df = self._rows.join(sampled_counts, ["key", "copy"], "left").fillna(
            {"taken": 0}
        )
        return report_df.select(
            col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole rows of ``docs`` in shuffled order, with one shard per partition.

        Each document is assigned by its middle word, so a source misses its target by at most half a document.
        """
        key_col = unique_column_name()
        order_col = unique_column_name()
        positions = (
            self._repetitions()
            .withColumn("middle", expr("start + size DIV 2"))
            .filter("middle < n_taken")
        )
        positions = self._in_blocks(positions, f"middle DIV {self._recipe.block_words}")
        positions = settle(
            positions.select(
                col("key").alias(key_col),
                struct("shard", "position", "start").alias(order_col),
            )
        )
        docs = self._docs.withColumn(key_col, self._key)
        joined = salted_join(
            positions,
            docs.dropDuplicates([key_col]) if self._has_repeats else docs,
            [key_col],
            identity=[order_col],
        )
        shards = joined.repartitionById(self.n_shards, col(order_col).shard.cast("int"))
        return shards.sortWithinPartitions(order_col).drop(key_col, order_col)

    def _repetitions(self) -> DataFrame:
        """Return a row per document and epoch whose ``start`` offset is in the sampled part of its source's stream."""
        epochs = explode(sequence(lit(0), lit(self._recipe.max_epochs - 1)))
        df = self._rows.filter("size > 0").withColumn("epoch", epochs)
        return df.withColumn("start", expr("epoch * source_size + offset")).filter(
            "start < n_taken"
        )

    def _spans(self) -> DataFrame:
        block_size = self._recipe.block_words
        df = self._repetitions().withColumn(
            "stop", expr("least(start + size, n_taken)")
        )
        span_start = f"greatest(start, block * {block_size})"
        span_end = f"least(stop, (block + 1) * {block_size})"
        return self._in_blocks(
            df,
            f"explode(sequence(start DIV {block_size}, (stop - 1) DIV {block_size}))",
        ).selectExpr(
            *("key", "copy", "id", "source", "epoch", "shard", "position", "start"),
            f"{span_start} - start AS first_word",
            f"{span_end} - {span_start} AS n_words",
        )

    def _in_blocks(self, df: DataFrame, block: str) -> DataFrame:
        return df.withColumn("block", expr(block)).join(
            self._blocks, ["source_no", "block"]
        )


def _row_digest(docs: DataFrame, text: str) -> Column:
    """Return a hash of the whole row, used to identify exact duplicates."""
    other_columns = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != text
    ]
    values = [isnull(text), xxhash64(text), *other_columns]
    return unhex(
        md5(to_json(struct(*(value.alias(str(i)) for i, value in enumerate(values)))))
    )


def _plan_sources(distinct_df: DataFrame, recipe: Recipe) -> pa.Table:
    aggregations = [
        expr("sum(size * n_copies) AS size"),
        expr("sum(n_copies) AS n_rows"),
    ]
    source_stats = (
        distinct_df.groupBy("source")
        .agg(*aggregations)
        .orderBy(asc_nulls_last("source"))
        .head(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group the small ones before mixing"
        )
    names = [row.source for row in source_stats]
    sizes = [row.size for row in source_stats]
    weights = recipe.weights(names) if callable(recipe.weights) else recipe.weights
    total = Fraction(recipe.share) * sum(sizes)
    target_sizes = targets(
        sizes, [weights.get(name, 0) for name in names], total, recipe.max_epochs
    )
    counts = {
        "source_no": range(len(names)),
        "source_size": sizes,
        "n_rows": [row.n_rows for row in source_stats],
        "n_taken": [round(target) for target in target_sizes],
        "n_blocks": [
            -(-round(target) // recipe.block_words) for target in target_sizes
        ],
    }
    columns = {
        "source": pa.array(names, pa.string()),
        "target": pa.array(map(float, target_sizes), pa.float64()),
    }
    return pa.table(
        columns
        | {name: pa.array(values, pa.int64()) for name, values in counts.items()}
    )


def _with_stream_offsets(distinct_df: DataFrame, seed: int) -> DataFrame:
    """Explode to one row per ``copy`` and add its word ``offset`` in the source's shuffled stream.

    The cumulative sum is computed in two levels: within stripes, then across them. This limits both
    windows to roughly the square root of the source's row count.
    """
    buckets = distinct_df.withColumn(
        "first_copy", expr(f"explode(sequence(0L, n_copies - 1, {ROWS_PER_BUCKET}L))")
    ).withColumns(
        {
            "n_copies": expr(f"least(n_copies - first_copy, {ROWS_PER_BUCKET})"),
            "draw": xxhash64("key", "first_copy", lit(seed)),
        }
    )
    buckets = buckets.withColumns(
        {
            "stripe": expr("pmod(draw, ceil(sqrt(n_rows)))"),
            "words": expr("size * n_copies"),
        }
    )

    def sum_preceding_words(partition_by: Sequence[str], *order_by: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - col("words")

    stripe_keys = ["source_no", "stripe"]
    stripes = buckets.groupBy(stripe_keys).agg(F.sum("words").alias("words"))
    buckets = lookup_join(
        buckets,
        stripes.select(
            *stripe_keys, sum_preceding_words(["source_no"], "stripe").alias("offset")
        ),
        stripe_keys,
    )
    buckets = buckets.withColumn(
        "offset",
        col("offset") + sum_preceding_words(stripe_keys, "draw", "key", "first_copy"),
    )
    return buckets.withColumn(
        "place", expr("explode(sequence(0L, n_copies - 1))")
    ).selectExpr(
        *(
            "key",
            "id",
            "size",
            "source",
            "source_no",
            "source_size",
            "target",
            "n_taken",
        ),
        "first_copy + place AS copy",
        "offset + place * size AS offset",
    )
