"""Assign blocks from multiple sources to shards as a global random shuffle would, without running the shuffle.

The root of a binary tree holds every source's block quota. Each node assigns a multivariate
hypergeometric sample of its blocks to the left half of its shards, and the rest to the right half.
Sampling is seeded per node, so each task can compute its own shards independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vecgroups.llm.words import GOLDEN_RATIO_64, run_indices, positions_in_runs, mix64

FEISTEL_PASSES = 6


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Return one row per ``source_no`` and ``block`` below its quota, with its ``shard`` and ``position`` in the shard.

    Shard sizes differ by at most one block.
    """
    quotas = np.array(quotas, np.int64)
    keys = np.random.default_rng(seed).integers(
        2**64, size=len(quotas), dtype=np.uint64
    )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, n_shards, shard_range, seed
            ):
                sources = run_indices(counts)
                blocks = permute(
                    offsets[sources] + positions_in_runs(counts),
                    quotas[sources],
                    keys[sources],
                )
                positions = np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(blocks)
                )
                columns = [sources, blocks, np.full(len(blocks), shard), positions]
                yield pa.record_batch(
                    columns, ["source_no", "block", "shard", "position"]
                )

    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "source_no bigint, block bigint, shard bigint, position bigint"
    # Spark underestimates the result's size from the small input range, so hint a merge join to prevent a broadcast.
    return (
        spark.range(0, n_shards, 1, n_partitions)
        .mapInArrow(assign_blocks, schema)
        .hint("merge")
    )


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(shard, offsets, counts)`` for each shard in ``shard_range``.

    For each source, ``offsets`` is the number of blocks in earlier shards and ``counts`` the number in this shard.
    """
    total = int(quotas.sum())

    def split_node(
        low: int, high: int, offsets: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        if high <= shard_range.start or low >= shard_range.stop:
            return
        if high - low == 1:
            yield low, offsets, counts
            return
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, n_left
        )
        yield from split_node(low, middle, offsets, left_counts)
        yield from split_node(middle, high, offsets + left_counts, counts - left_counts)

    return split_node(0, n_shards, np.zeros_like(quotas), quotas)


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count for each category.

    NumPy's sampler is limited to a billion items. This one selects every item with equal probability, then
    corrects the total the same way. Every step treats all items equally, so the sample is exactly uniform.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the range up to the next even power of two, and is reapplied until the
    result is in range (cycle walking).
    """
    permuted = indices.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        key = keys[pending]
        for _ in range(FEISTEL_PASSES):
            left, right, key = (
                right,
                left ^ (mix64(right ^ key) & mask),
                key + GOLDEN_RATIO_64,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)
