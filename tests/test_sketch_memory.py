"""Tests that sketching long vectors uses bounded memory, regardless of the number of vectors per task."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array_repeat, lit

from vecgroups.functions.countmin import CountMin
from vecgroups.operators.tiling import Tiling


def test_sketching_long_vectors_uses_bounded_task_memory(spark, monkeypatch):
    vectors = spark.range(3).select(
        lit(1).alias("set_id"), "id", array_repeat(lit(1), 5000).alias("vec")
    )
    sketch = CountMin(0.01)
    map_funcs = []
    allocated_bytes = []
    original_map_in_arrow = type(vectors).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        map_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    def compute_counters(matrix):
        allocated_bytes.append(pa.total_allocated_bytes())
        return sketch.counters(0, matrix)[1]

    monkeypatch.setattr(type(vectors), "mapInArrow", map_in_arrow_spy)
    Tiling(vectors).condensed(sketch.width, compute_counters)
    row = pa.record_batch(
        {
            "set_id": pa.array([1], "int32"),
            "id": [1],
            "fresh": [True],
            "vec": [[1] * 5000],
        }
    )
    row, baseline_bytes = (
        row.append_column("n", pa.array([5000], "int32")),
        pa.total_allocated_bytes(),
    )
    assert (
        sum(map(len, map_funcs[0](row.take(np.zeros(100, int)) for _ in range(40))))
        == 4000
    )
    assert max(allocated_bytes) - baseline_bytes < 2**25
