"""Exact distribution of the variances of all triples in each set."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    shiftleft,
    struct,
)

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import iter_triple_scores
from vecgroups.operators.skew import broadcast_if_few_rows
from vecgroups.operators.tiling import Tiling
from vecgroups.sources.workspace import checkpoint_with_metrics

# A variance is encoded as the bit pattern of the double (variance + 1) minus that of 1.0. The encoding is
# monotonic and uses at most 60 bits. These are the unresolved bit counts initially and after each narrowing pass.
UNRESOLVED_BITS = (60, 40, 30, 20, 10, 0)
_BITS_OF_ONE = int(np.float64(1).view(np.int64))

MAX_RANKED_TRIPLES = 250_000


def histogram(tiling: Tiling) -> DataFrame:
    """Count each set's triples by variance bin: 0 for variances below 1, otherwise ``k`` for ``[2^(k-1), 2^k)``."""
    schema = "bin int, n_triples bigint, min_variance double, max_variance double"
    return (
        tiling.map(_tile_histogram, schema)
        .groupBy(*tiling.keys, "bin")
        .agg(
            F.sum("n_triples").alias("n_triples"),
            F.min("min_variance").alias("min_variance"),
            F.max("max_variance").alias("max_variance"),
        )
    )


def quantile_thresholds(
    tiling: Tiling, per_milles: Sequence[int], max_ranked: int = MAX_RANKED_TRIPLES
) -> DataFrame:
    """Return the smallest ``tau`` that admits each requested per-mille fraction of each set's triples.

    ``n_admitted`` counts the triples at or below ``tau``. Radix selection avoids sorting all triples: each pass
    counts them by the next bits of their encoded variances and keeps the range containing the target rank,
    until that range is small enough to rank. Single-tile sets need no narrowing passes.
    """
    if not all(0 < per_mille <= 1000 for per_mille in per_milles):
        raise ValueError(
            f"shares must lie between 1 and 1000 per mille, not {per_milles}"
        )
    keys = tiling.keys
    targets = (
        tiling.set_sizes()
        .withColumn("per_mille", explode(lit(sorted(set(per_milles)))))
        .selectExpr(
            *keys,
            "per_mille",
            "(cast(n_all AS decimal(20, 0)) * per_mille + 999) DIV 1000 AS rank",
            f"{UNRESOLVED_BITS[0]} AS open_bits",
            "0L AS prefix",
            "0L AS n_below",
            "n_all AS n_inside",
            "n_scattered",
        )
    )
    is_wide = col("n_scattered") > max_ranked
    for bits_before, bits_after in pairwise(UNRESOLVED_BITS):
        targets, metrics = checkpoint_with_metrics(targets, n_wide=count_if(is_wide))
        wide_targets = targets.filter(is_wide)
        if not (n_wide := metrics["n_wide"]):
            break
        wide_sets = tiling.restricted_to(
            broadcast_if_few_rows(wide_targets.select(keys), n_wide)
        )
        targets = targets.filter(~is_wide).unionByName(
            _narrow_targets(wide_sets, wide_targets, bits_before, bits_after)
        )

    schema = "per_mille int, rank bigint, n_below bigint, order_key binary, tau double, n_equal bigint"
    candidates = tiling.map(
        _values_in_range, schema, context=_targets_to_context(targets, keys)
    )
    cumulative_window = Window.partitionBy(*keys, "per_mille").orderBy("order_key")
    return (
        candidates.groupBy(*keys, "per_mille", "rank", "n_below", "order_key", "tau")
        .agg(F.sum("n_equal").alias("n_equal"))
        .withColumn(
            "n_admitted", col("n_below") + F.sum("n_equal").over(cumulative_window)
        )
        .filter("n_admitted >= rank AND n_admitted - n_equal < rank")
        .select(*keys, "per_mille", "tau", "n_admitted")
    )


def _tile_histogram(tile: Tile) -> Iterator[Columns]:
    """Build a tile's histogram by sorting each chunk of scores and finding bin boundaries with binary search."""
    scale = tile.variance.scale
    bins = {}
    for scores in map(np.sort, iter_triple_scores(tile, tile.variance)):
        while len(scores):
            min_score = int(scores[0])
            bin_index = (min_score // scale).bit_length()
            size = int(
                scores.searchsorted(
                    min((scale << bin_index) - 1, int(scores[-1])), side="right"
                )
            )
            count, low, high = bins.get(bin_index, (0, min_score, min_score))
            bins[bin_index] = (
                count + size,
                min(low, min_score),
                max(high, int(scores[size - 1])),
            )
            scores = scores[size:]
    yield {
        "bin": list(bins),
        "n_triples": [count for count, _, _ in bins.values()],
        "min_variance": [low / scale for _, low, _ in bins.values()],
        "max_variance": [high / scale for _, _, high in bins.values()],
    }


def _targets_to_context(targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    target = struct("per_mille", "rank", "open_bits", "prefix", "n_below", "n_inside")
    return targets.groupBy(*keys).agg(collect_list(target).alias("targets"))


def _encode_variances(tile: Tile, scores: np.ndarray) -> np.ndarray:
    return (tile.variance.values(scores) + 1).view(np.int64) - _BITS_OF_ONE


def _narrow_targets(
    tiling: Tiling, targets: DataFrame, bits_before: int, bits_after: int
) -> DataFrame:
    """Run one narrowing pass, reducing each target's unresolved bits from ``bits_before`` to ``bits_after``."""
    digit_bits = bits_before - bits_after

    def kernel(tile: Tile) -> Iterator[Columns]:
        prefixes = {target["prefix"] for target in tile.context["targets"].as_py()}
        counts = {
            prefix: np.zeros(2**digit_bits, dtype=np.int64) for prefix in prefixes
        }
        for scores in iter_triple_scores(tile, tile.variance):
            codes = _encode_variances(tile, scores)
            for prefix in prefixes:
                codes_in_range = (
                    codes
                    if bits_before == UNRESOLVED_BITS[0]
                    else codes[codes >> bits_before == prefix]
                )
                np.add.at(
                    counts[prefix],
                    (codes_in_range >> bits_after) - (prefix << digit_bits),
                    1,
                )
        for prefix in prefixes:
            digits = np.flatnonzero(counts[prefix])
            yield {
                "prefix": prefix,
                "digit": digits,
                "n_triples": counts[prefix][digits],
            }

    keys = [*tiling.keys, "prefix"]
    schema = "prefix bigint, digit bigint, n_triples bigint"
    ranges = (
        tiling.map(kernel, schema, context=_targets_to_context(targets, tiling.keys))
        .groupBy(*keys, "digit")
        .agg(F.sum("n_triples").alias("n_triples"))
        .withColumn(
            "n_through",
            F.sum("n_triples").over(Window.partitionBy(keys).orderBy("digit")),
        )
    )
    return (
        targets.join(ranges, keys)
        .withColumn("n_below", expr("n_below + n_through - n_triples"))
        .filter("n_below < rank AND rank <= n_below + n_triples")
        .withColumns(
            {
                "open_bits": lit(bits_after),
                "prefix": shiftleft("prefix", digit_bits) + col("digit"),
                "n_inside": col("n_triples"),
                "n_scattered": col("n_triples"),
            }
        )
        .select(targets.columns)
    )


def _values_in_range(tile: Tile) -> Iterator[Columns]:
    """Yield the candidate variances in each target's range, with their counts."""
    targets = tile.context["targets"].as_py()
    ranges = {(target["open_bits"], target["prefix"]) for target in targets}
    chunks = defaultdict(list)
    ties = defaultdict(Counter)
    for scores in iter_triple_scores(tile, tile.variance):
        codes = _encode_variances(tile, scores)
        for open_bits, prefix in ranges:
            scores_in_range = scores[codes >> open_bits == prefix]
            if open_bits:
                chunks[open_bits, prefix].append(scores_in_range)
            else:
                ties[prefix].update(scores_in_range.tolist())
    for target in targets:
        open_bits = target["open_bits"]
        prefix = target["prefix"]
        counts = (
            _count_scores_near_rank(np.concatenate(chunks[open_bits, prefix]), target)
            if open_bits
            else ties[prefix]
        )
        distinct_scores = np.array(list(counts), dtype=object)
        yield {
            **target,
            "order_key": tile.variance.order_keys(distinct_scores),
            "tau": tile.variance.values(distinct_scores),
            "n_equal": list(counts.values()),
        }


def _count_scores_near_rank(scores: np.ndarray, target: Mapping[str, int]) -> Counter:
    """Count the scores that could have the target rank once merged with those from other tiles.

    The lowest candidate's count includes all smaller scores. Scores above the highest candidate are ignored.
    """
    if not len(scores):
        return Counter()
    target_index = target["rank"] - target["n_below"] - 1
    bound_indices = np.clip(
        [target_index - (target["n_inside"] - len(scores)) - 1, target_index],
        0,
        len(scores) - 1,
    )
    lower_bound, upper_bound = np.partition(scores, bound_indices)[
        bound_indices
    ].tolist()
    counts = Counter(scores[(scores > lower_bound) & (scores <= upper_bound)].tolist())
    counts[lower_bound] = np.count_nonzero(scores <= lower_bound)
    return counts
