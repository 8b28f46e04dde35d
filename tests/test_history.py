"""Tests for the variance history of many triples over frequently revised vectors."""

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from vecgroups.operators import history, listed
from vecgroups.operators.revisions import VERSION_SCHEMA
from vecgroups.sources.tables import SCHEMAS

IDS = [f"v{i}" for i in range(16)]
TAU = 20


def make_frequent_revisions():
    rng, versions = np.random.default_rng(0), []
    for vector_id in IDS:
        versions.append(
            (1, vector_id, rng.integers(9, size=4).tolist(), None, None, False)
        )
    for revision_id in range(320):
        vec = rng.integers(9, size=3 if revision_id % 31 == 0 else 4).tolist()
        offset = timedelta(hours=revision_id // 3)
        versions.append(
            (
                1,
                str(rng.choice(IDS)),
                vec,
                revision_id,
                datetime(2024, 1, 1) + offset,
                revision_id % 17 == 0,
            )
        )
    return versions


def replay_history(entry_id, member_ids, versions):
    current_vectors, variances = {}, {}
    for _, vector_id, vec, _, time, deleted in (
        version for version in versions if version[1] in member_ids
    ):
        current_vectors[vector_id], variances[time] = [] if deleted else vec, None
        if len(current_vectors) == 3 and {
            len(member) for member in current_vectors.values()
        } == {n := len(vec)}:
            summed = [sum(column) for column in zip(*current_vectors.values())]
            variances[time] = Fraction(
                n * sum(value**2 for value in summed) - sum(summed) ** 2, n**2
            )
    changes = [
        change
        for change, prev in zip(variances.items(), [None, *variances.values()])
        if change[1] != prev
    ]
    ends = [time for time, _ in changes[1:]] + [None]
    periods = [
        (start, end, float(value), value <= TAU)
        for (start, value), end in zip(changes, ends)
        if value is not None
    ]
    return {
        (entry_id, number, *period) for number, period in enumerate(periods, start=1)
    }


@pytest.mark.parametrize(
    "block_elements, most_copies", [(10**6, 1), (120, 2), (20, 40)]
)
def test_version_replication_is_bounded_regardless_of_reference_count(
    spark, monkeypatch, block_elements, most_copies
):
    vector_row_counts = []
    original_map_parts = listed.map_parts

    def map_parts_spy(df, *args, **kwargs):
        vector_row_counts.append(df.filter("vec IS NOT NULL").count())
        return original_map_parts(df, *args, **kwargs)

    monkeypatch.setattr(listed, "map_parts", map_parts_spy)
    monkeypatch.setattr(history, "BLOCK_ELEMENTS", block_elements)
    versions = make_frequent_revisions()
    entries = [(entry_id, 1, *ids) for entry_id, ids in enumerate(combinations(IDS, 3))]
    dfs = spark.createDataFrame(
        entries, SCHEMAS["listed_triples"]
    ), spark.createDataFrame(versions, VERSION_SCHEMA)
    actual = [tuple(row) for row in history.variance_history(*dfs, TAU).collect()]
    expected = set().union(
        *(replay_history(entry[0], entry[2:], versions) for entry in entries)
    )
    assert len(actual) == len(expected) and set(actual) == expected
    assert sum(vector_row_counts) <= most_copies * len(versions)
