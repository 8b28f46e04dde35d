"""Tests for the bucketed search for very low-variance triples against a brute-force search."""

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import (
    edge_case_vectors,
    chained_vector_set,
    random_vector_set,
    write_tables,
)
from vecgroups.operators import buckets
from vecgroups.operators.search import find_triples


@pytest.mark.parametrize("lookup_cost", [0, buckets.LOOKUP_COST])
@pytest.mark.parametrize("tau", [0, 50])
def test_triples_match_brute_force_when_groups_span_blocks(
    as_vectors, monkeypatch, tau, lookup_cost
):
    monkeypatch.setattr(buckets, "LOOKUP_COST", lookup_cost)
    rows = (
        edge_case_vectors()
        + chained_vector_set(60, 5, length=40)
        + random_vector_set(60, 25, 40, -999, 999)
    )
    actual = buckets.find_rare_triples(as_vectors(rows), tau, block_size=3).collect()
    assert_same_rows(actual, brute_force.low_variance_triples(rows, tau))
    assert sum(row.set_id == 60 for row in actual) == 5
