"""Estimates of each set's variance distribution from a bounded random sample of its triples.

The sample size depends on the error tolerance, not on the size of the set. Sampling is deterministic
and uniform for sets of any size; sets with fewer triples than the sample size are evaluated in full.
Each triple is sampled as three ranks by the task that processes its group. For a group that is split
into blocks, only the vectors at the sampled ranks are shuffled together.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    row_number,
    xxhash64,
)

from vecgroups.kernels.arrow import Columns, to_matrix
from vecgroups.kernels.exact import to_decimal_fraction, divide_to_float
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import iter_triple_scores
from vecgroups.kernels.weights import triple_scaled_variances
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.skew import broadcast_if_few_rows
from vecgroups.operators.tiling import Tiling
from vecgroups.sources.workspace import settle, checkpoint_with_metrics

# Probability that a single estimate exceeds its error bound.
FAILURE_PROBABILITY = 1e-9
# Fraction of a percentile's error budget allocated to summarising the sample batches.
SUMMARY_SHARE = 0.2
# Sets per sampling task. Drawing the batches for this many sets takes a few seconds.
TASK_DRAWS = 16

# Takes a sample batch's scaled variances (n^2 * variance), n, and whether the batch covers the whole set.
SummaryFunction = Callable[[np.ndarray, int, bool], Columns]


def estimate_percentiles(
    tiling: Tiling, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate percentiles as ``pct, n_all, tau``, with ranks off by at most ``rank_error`` of all triples.

    The sample size comes from the Dvoretzky-Kiefer-Wolfowitz inequality. Each sample batch is summarised
    as evenly spaced order statistics, each weighted by the number of values since the previous one.
    """
    sampling_error = (1 - SUMMARY_SHARE) * rank_error
    sample_size = math.log(2 / FAILURE_PROBABILITY) / (2 * sampling_error**2)
    n_quantiles = math.ceil(1 / (SUMMARY_SHARE * rank_error))
    percentiles = sorted(set(percentiles))

    def summarise(scaled_variances: np.ndarray, n: int, is_whole_set: bool) -> Columns:
        steps = (
            np.array([*percentiles, 100])
            if is_whole_set
            else np.arange(1, n_quantiles + 1)
        )
        ranks = np.setdiff1d(-(-steps * len(scaled_variances) // steps[-1]), [0])
        return {
            "variance": divide_to_float(np.sort(scaled_variances)[ranks - 1], n**2),
            "weight": np.diff(ranks, prepend=0),
        }

    set_window = Window.partitionBy(tiling.keys)
    return (
        _summarise_samples(
            tiling, sample_size, summarise, "variance double, weight bigint"
        )
        .withColumn("so_far", F.sum("weight").over(set_window.orderBy("variance")))
        .withColumn("sampled", F.sum("weight").over(set_window))
        .withColumn("pct", explode(lit(percentiles)))
        .filter("100 * so_far >= pct * sampled")
        .groupBy(*tiling.keys, "pct", "n_all")
        .agg(F.min("variance").alias("tau"))
    )


def estimate_counts(
    tiling: Tiling, taus: Sequence[int], relative_error: float, additive_error: float
) -> DataFrame:
    """Estimate the number of triples with a variance of at most each ``tau``, as ``tau, n_all, n_estimated``.

    The error is at most ``relative_error`` of the true count or ``additive_error`` of all triples, whichever
    is larger. The sample size comes from Bernstein's inequality at the point where the two bounds are equal.
    """
    worst_case_rate = additive_error / relative_error
    sample_size = (
        math.log(2 / FAILURE_PROBABILITY)
        * 2
        * (worst_case_rate + additive_error / 3)
        / additive_error**2
    )
    taus = sorted(set(taus))

    def summarise(scaled_variances: np.ndarray, n: int, _: bool) -> Columns:
        hits = [
            np.count_nonzero(scaled_variances <= to_decimal_fraction(tau) * n**2 // 1)
            for tau in taus
        ]
        return {"tau": taus, "sampled": len(scaled_variances), "hits": hits}

    return (
        _summarise_samples(
            tiling, sample_size, summarise, "tau int, sampled bigint, hits bigint"
        )
        .groupBy(*tiling.keys, "tau", "n_all")
        .agg(
            expr(
                "least(bigint(rint(sum(hits) / sum(sampled) * n_all)), n_all) AS n_estimated"
            )
        )
    )


def _summarise_samples(
    tiling: Tiling, sample_size: float, summary: SummaryFunction, schema: str
) -> DataFrame:
    """Apply ``summary`` to each batch of every set's sample and attach the set's ``n_all``."""

    def summarise_tile(tile: Tile) -> Iterator[Columns]:
        n_all = tile.context["n_all"].as_py()
        if n_all <= sample_size:
            scaled_variances = (
                np.concatenate(list(iter_triple_scores(tile, tile.variance))) // 2
            )
            yield {
                "n_all": n_all,
                **summary(scaled_variances, tile.n, len(scaled_variances) == n_all),
            }
        elif (
            ranks := _sample_group_ranks(
                tile.context["seed"].as_py(), len(tile), n_all, sample_size
            )
        ).size:
            yield {
                "n_all": n_all,
                **summary(tile.variance.scores(ranks) // 2, tile.n, False),
            }

    def summarise_batch(key: Key, rows: pa.RecordBatch) -> Iterator[Columns]:
        scaled_variances = triple_scaled_variances(
            to_matrix(rows[:-1]["vec"]),
            rows["triples"][-1].values.to_numpy().reshape(3, -1),
        )
        yield {
            "n_all": rows["n_all"][-1].as_py(),
            **summary(scaled_variances, key["n"], False),
        }

    needs_batching = (col("n_all") > sample_size) & (col("blocks") > 1)
    schema = f"n_all bigint, {schema}"
    groups = tiling.groups.filter("n_vectors >= 3").join(
        tiling.set_sizes(), tiling.keys
    )
    groups = groups.select(
        *tiling.group, "blocks", "n_all", xxhash64(*tiling.group).alias("seed")
    )
    groups, metrics = checkpoint_with_metrics(groups, n_split=count_if(needs_batching))
    tiled_groups = groups.filter(~needs_batching).drop("blocks")
    split_groups = groups.filter(needs_batching)
    if not metrics["n_split"]:
        return tiling.map(summarise_tile, schema, context=tiled_groups)
    split_keys = broadcast_if_few_rows(
        split_groups.select(tiling.group), metrics["n_split"]
    )
    batches = _sample_triple_batches(
        tiling.restricted_to(split_keys),
        split_groups.select(*tiling.keys, "n_all").distinct(),
        sample_size,
    )
    batch_summaries = map_parts(
        batches,
        tiling.group,
        summarise_batch,
        schema,
        part=["lot"],
        order=["block", "place"],
    )
    return (
        tiling.rest(split_keys)
        .map(summarise_tile, schema, context=tiled_groups)
        .unionByName(batch_summaries)
    )


def _sample_triple_batches(
    tiling: Tiling, set_sizes: DataFrame, sample_size: float
) -> DataFrame:
    """Return, for each sample batch (``lot``), the vectors it references and a row of ``triples`` indexing them.

    Triples from the same combination of blocks share a batch, so a batch references at most six blocks' worth of vectors.
    """

    def sample_batches(_: Key, blocks: pa.RecordBatch) -> Iterator[Columns]:
        counts = blocks["count"].to_numpy()
        n_all = blocks["n_all"][0].as_py()
        offsets = np.cumsum(counts) - counts
        ranks = _sample_group_ranks(
            blocks["seed"][0].as_py(), counts.sum(), n_all, sample_size
        )
        triple_blocks = np.searchsorted(offsets, ranks, "right") - 1
        _, tile_idx, n_sampled = np.unique(
            len(counts) ** np.arange(3) @ triple_blocks,
            return_inverse=True,
            return_counts=True,
        )
        batch_ids = (np.cumsum(np.minimum(n_sampled, counts.max())) // counts.max())[
            tile_idx
        ]
        order = np.argsort(batch_ids, kind="stable")
        for batch_id, sample_idx in enumerate(
            np.split(order, np.flatnonzero(np.diff(batch_ids[order], prepend=-1)))[1:]
        ):
            unique_ranks, triples = np.unique(ranks[:, sample_idx], return_inverse=True)
            block_idx = np.searchsorted(offsets, unique_ranks, "right") - 1
            members = {
                "block": blocks["block"].to_numpy()[None, block_idx],
                "place": (unique_ranks - offsets[block_idx] + 1)[None],
            }
            yield {
                "lot": batch_id,
                "n_all": n_all,
                "triples": triples.reshape(1, -1),
                **members,
            }

    def repartition_for_sampling(blocks: DataFrame) -> DataFrame:
        """Repartition explicitly: the block counts are so small that AQE would coalesce all sampling into one task."""
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        return blocks.repartition(
            max(cores, math.ceil(set_sizes.count() / TASK_DRAWS)), *group_keys
        )

    group_keys = tiling.group
    members = tiling.members()
    blocks = (
        members.groupBy(*group_keys, "block")
        .count()
        .join(set_sizes, tiling.keys)
        .withColumn("seed", xxhash64(*group_keys))
    )
    schema = (
        "lot int, n_all bigint, triples array<int>, block array<int>, place array<int>"
    )
    batches = settle(
        map_parts(
            blocks,
            group_keys,
            sample_batches,
            schema,
            order=["block"],
            shuffle=repartition_for_sampling,
        )
    )
    vector_refs = batches.select(
        *group_keys, "lot", inline(arrays_zip("block", "place"))
    )
    ranked = members.withColumn(
        "place",
        row_number().over(Window.partitionBy(*group_keys, "block").orderBy("id")),
    )
    vectors = vector_refs.join(
        ranked.select(*group_keys, "block", "place", "vec").hint("merge"),
        [*group_keys, "block", "place"],
    )
    return vectors.unionByName(batches.drop("block", "place"), allowMissingColumns=True)


def _sample_group_ranks(
    seed: int, n_vectors: int, n_all: int, sample_size: float
) -> np.ndarray:
    """Sample rank triples for a group in proportion to its share of the set's ``n_all`` triples."""
    rng = np.random.default_rng(seed % 2**64)
    return _sample_rank_triples(
        rng, n_vectors, rng.poisson(sample_size * math.comb(n_vectors, 3) / n_all)
    )


def _sample_rank_triples(
    rng: np.random.Generator, n_vectors: int, count: int
) -> np.ndarray:
    """Sample ``count`` triples of distinct ranks uniformly, each as a column sorted in ascending order."""
    first, second, third = (
        rng.integers(max(n_vectors - n_chosen, 1), size=count) for n_chosen in range(3)
    )
    second += second >= first
    lower = np.minimum(first, second)
    higher = np.maximum(first, second)
    third += third >= lower
    third += third >= higher
    return np.array(
        [
            np.minimum(lower, third),
            np.clip(third, lower, higher),
            np.maximum(higher, third),
        ]
    )
