"""Tests for passing grouped DataFrame rows to NumPy code and packing the results into Arrow batches."""

from decimal import Decimal

import numpy as np
import pyarrow as pa

from vecgroups.kernels.arrow import MAX_RESULTS_PER_BATCH, prefetch_batches, to_batches
from vecgroups.operators.batches import map_parts
from vecgroups.operators.skew import with_shards


def test_map_parts_passes_complete_sorted_groups_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(200).selectExpr(
        "nullif(int(sqrt(id)), 3) AS key", "-id AS value"
    )

    def collect_values(_, group):
        yield {"gathered": [group["value"].to_pylist()]}

    values_by_key = dict(
        map_parts(
            df, ["key"], collect_values, "gathered array<bigint>", order=["value"]
        ).collect()
    )
    assert values_by_key == {
        None if key == 3 else key: sorted(
            -value for value in range(key**2, min((key + 1) ** 2, 200))
        )
        for key in range(15)
    }


def test_hot_key_is_split_into_shards_of_target_size(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS key", "id")
    shard_sizes = (
        with_shards(df, ["key"], ["id"], 100).groupBy("key", "shard").count().collect()
    )
    assert sum(row["count"] for row in shard_sizes) == 3000
    assert sorted(row.shard for row in shard_sizes if row.key == -1) == list(range(10))
    assert max(row["count"] for row in shard_sizes) < 150


def test_mixed_shape_results_are_packed_into_one_batch():
    schema = pa.schema(
        {"flag": pa.bool_(), "exact": pa.decimal128(38, 0), "row": pa.list_(pa.int64())}
    )
    results = [
        {"flag": True, "exact": np.array([1, -2]), "row": np.array([[1, 2], [3, 4]])},
        {
            "flag": [],
            "exact": np.array([], dtype=np.int64),
            "row": np.empty((0, 5), dtype=np.int64),
        },
        {
            "flag": np.array([False]),
            "exact": np.array([10**30]),
            "row": np.array([[5]]),
        },
    ]
    (batch,) = to_batches(results, schema)
    assert batch.to_pydict() == {
        "flag": [True, True, False],
        "exact": [Decimal(1), Decimal(-2), Decimal(10**30)],
        "row": [[1, 2], [3, 4], [5]],
    }


def test_results_are_split_at_max_batch_size():
    batches = to_batches(
        ({"number": k} for k in range(MAX_RESULTS_PER_BATCH + 5)),
        pa.schema({"number": pa.int32()}),
    )
    assert [len(batch) for batch in batches] == [MAX_RESULTS_PER_BATCH, 5]


def test_prefetch_stops_at_byte_limit():
    batches = [pa.record_batch({"value": np.full(10, i)}) for i in range(6)]
    source = iter(batches)
    assert next(prefetch_batches(source, limit=200)) == batches[0]
    assert list(source) == batches[3:]
    for limit in (0, 200, 10**6):
        assert list(prefetch_batches(batches, limit)) == batches
