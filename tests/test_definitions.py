"""Test jobs against expected results computed by hand or in plain Python rather than in SQL."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, groupby, product

import pytest

from tests import brute_force
from tests.brute_force import variance
from tests.comparing import assert_same_rows
from tests.datasets import INT32_MAX, START, edge_case_tables, write_tables
from vecgroups.cli import discover_jobs

TABLES = edge_case_tables()
VALID_ROWS = [row for row in TABLES["stored_vectors"] if row[2] and None not in row[2]]
VECTORS = {(set_id, name): vec for set_id, name, vec in VALID_ROWS}
SUMS = brute_force.sums(VALID_ROWS)
TAUS = (20, 50, 310, 360, 410)
WIDTHS = {0.0001: 27183, 0.001: 2719, 0.002: 1360, 0.01: 272}


@pytest.fixture
def check(spark, awkward_dir, tmp_path):
    """Return a helper that runs a job and asserts its rows, using the edge-case tables unless others are given."""

    def assert_job_output(job_name, expected, **tables):
        rows = discover_jobs()[job_name](
            spark, write_tables(tmp_path, **tables) if tables else awkward_dir
        ).collect()
        assert rows
        assert_same_rows(
            rows,
            [
                [float(x) if isinstance(x, Fraction) else x for x in row]
                for row in expected
            ],
        )

    return assert_job_output


def get_member_vectors(entry, vectors=VECTORS):
    _, set_id, *names = entry
    members = [
        vectors[set_id, name]
        for name in dict.fromkeys(names)
        if vectors.get((set_id, name))
    ]
    return members if len(members) == 3 and len(set(map(len, members))) == 1 else None


LISTED_TRIPLE_SUMS = {
    entry: brute_force.summed(get_member_vectors(entry))
    for entry in TABLES["listed_triples"]
    if get_member_vectors(entry)
}


def mean(vec):
    return Fraction(sum(vec), len(vec))


def dot(one, other):
    return sum(x * y for x, y in zip(one, other))


def estimate(vec, epsilon=0.01):
    return brute_force.estimate(vec, epsilon, "affine")


def sketch(vec, epsilon=0.01):
    return [
        [row[bucket] for bucket in range(WIDTHS[epsilon])]
        for row in brute_force.sketch_rows(vec, epsilon, "affine")
    ]


@cache
def margin(set_id, n, epsilon=0.01):
    return (
        Fraction(str(epsilon))
        * (3 * mean([sum(vec) for key, _, vec in VALID_ROWS if key == set_id])) ** 2
        / n
    )


@cache
def verdicts(triple, tau, epsilon):
    """Return whether a triple meets the ``tau`` threshold by its exact variance and by its sketch estimate."""
    values = variance(SUMS[triple]), estimate(SUMS[triple], epsilon) - margin(
        triple[0], len(SUMS[triple]), epsilon
    )
    return tuple(value <= tau if tau == 400 else value >= tau for value in values)


def count_positives(triples, tau, epsilon):
    counts = Counter(verdicts(triple, tau, epsilon) for triple in triples)
    return (
        counts[True, True] + counts[True, False],
        counts[True, True] + counts[False, True],
        counts[True, True],
    )


def as_lines(set_id, lines):
    return [
        (set_id, line_no, line, START) for line_no, line in enumerate(lines, start=1)
    ][::-1]


def test_infer_file_schemas(check):
    lines = as_lines(1, ['1,2147483648,1e3,"a,b",', " ", None, '"-2",7,4, 5\r'])
    types = [("int", 2), ("bigint", 2), ("double", 2), ("string", 2), ("string", 0)]
    check(
        "infer_file_schemas",
        [(1, index, *field) for index, field in enumerate(types)],
        vector_lines=lines,
    )


def test_preview_vector_files(check):
    lines = as_lines(1, ["id,values", *(f"a,{k}" for k in range(12))]) + as_lines(
        2, [" b,1;2"]
    )
    expected = [*((1, k + 2, "a", [k]) for k in range(10)), (2, 1, "b", [1, 2])]
    check("preview_vector_files", expected, vector_lines=lines)


def test_quantise_embeddings(check):
    floats = [
        [0.5, -0.0625, -0.0],
        [2147483.5],
        [2147483.75],
        [],
        None,
        [None],
        [math.nan],
    ]
    check(
        "quantise_embeddings",
        [(0, [500, -63, 0]), (1, [2147483500])],
        embeddings=list(enumerate(floats)),
    )


def test_vector_moments(check):
    expected = [
        (*key, len(vec), sum(vec), dot(vec, vec), mean(vec), variance(vec))
        for key, vec in VECTORS.items()
    ]
    check("vector_moments", expected)


def test_set_mean_mass(check):
    rows = [
        (1, "a", [INT32_MAX, INT32_MAX]),
        (1, "b", [-4]),
        (1, "c", [None, -1]),
        (2, "a", []),
    ]
    check(
        "set_mean_mass",
        [(1, 2, 1, 1, INT32_MAX - 2.0), (2, 0, 1, 0, None)],
        stored_vectors=rows,
    )


def test_candidate_counts(check):
    groups = brute_force.groups(VALID_ROWS)
    check(
        "candidate_counts",
        [
            (*key, *(math.comb(len(group), k) for k in (1, 2, 3)))
            for key, group in groups.items()
        ],
    )


def test_sketch_vector_variance(check):
    def compute_metrics(vec, epsilon):
        return (
            min(dot(row, row) for row in sketch(vec, epsilon)),
            estimate(vec, epsilon),
            variance(vec),
        )

    cases = product(VECTORS.items(), WIDTHS.items())
    check(
        "sketch_vector_variance",
        [
            (*key, width, e, *compute_metrics(vec, e))
            for (key, vec), (e, width) in cases
        ],
    )


def test_sketch_pair_products(check):
    expected = []
    for (set_id, _), group in brute_force.groups(VALID_ROWS).items():
        for (id1, vec1), (id2, vec2) in combinations(sorted(group.items()), 2):
            estimated = min(map(dot, sketch(vec1), sketch(vec2)))
            exact = dot(vec1, vec2)
            if min(vec1 + vec2) >= 0:
                within_bound = 100 * (estimated - exact) <= sum(vec1) * sum(vec2)
                expected.append(
                    (set_id, id1, id2, Decimal(estimated), Decimal(exact), within_bound)
                )
    check("sketch_pair_products", expected)


def test_merge_listed_sketches(check):
    check(
        "merge_listed_sketches",
        [
            (entry[0], *row)
            for entry, z in LISTED_TRIPLE_SUMS.items()
            for row in enumerate(sketch(z))
        ],
    )


def test_listed_triple_estimates(check):
    metrics = [
        (entry[0], estimate(z), margin(entry[1], len(z)))
        for entry, z in LISTED_TRIPLE_SUMS.items()
    ]
    check(
        "listed_triple_estimates",
        [(k, e, m, e <= 400 + m, e >= 200_000 + m) for k, e, m in metrics],
    )


def test_estimate_equal_to_cutoff_is_classified_as_low(check):
    z = [62, 11, 1, 1, 1, -62, -11, -1, -1, -1, 0, 0]
    rows = [
        (1, "a", z),
        (1, "mass", [1680]),
        *((1, name, [0] * 12) for name in "bcdefgh"),
    ]
    expected = [(0, Fraction(1984, 3), Fraction(784, 3), True, False)]
    check(
        "listed_triple_estimates",
        expected,
        stored_vectors=rows,
        listed_triples=[(0, 1, "a", "b", "c")],
    )


def test_learn_sketch_correction(check):
    def fit_slope(n):
        squared_means, errors = zip(
            *(
                (mean(v) ** 2, estimate(v) - variance(v))
                for v in VECTORS.values()
                if len(v) == n
            )
        )
        return dot(squared_means, errors) / dot(squared_means, squared_means)

    slopes = {n: fit_slope(n) for n in set(map(len, LISTED_TRIPLE_SUMS.values()))}
    metrics = [
        (entry[0], len(z), estimate(z), slopes[len(z)], mean(z))
        for entry, z in LISTED_TRIPLE_SUMS.items()
    ]
    check(
        "learn_sketch_correction",
        [(k, n, e, s, e - s * m**2) for k, n, e, s, m in metrics],
    )


def test_sketch_precision_recall(check):
    expected = []
    for tau, (epsilon, width) in product((400, 200_000, 1_000_000), WIDTHS.items()):
        actual, predicted, tp = count_positives(SUMS, tau, epsilon)
        rates = (tp / divisor if divisor else None for divisor in (predicted, actual))
        expected.append((tau, width, epsilon, actual, predicted, tp, *rates))
    check("sketch_precision_recall", expected)


def test_choose_sketch_epsilon(check):
    expected = []
    for set_id in {triple[0] for triple in SUMS if verdicts(triple, 200_000, 0.01)[0]}:
        counts = {
            epsilon: count_positives(
                [t for t in SUMS if t[0] == set_id], 200_000, epsilon
            )
            for epsilon in WIDTHS
        }
        eligible = [
            (e, predicted)
            for e, (actual, predicted, tp) in counts.items()
            if 10 * tp >= 9 * max(actual, predicted)
        ]
        expected.append((set_id, counts[0.01][0], *max(eligible, default=(None, None))))
    check("choose_sketch_epsilon", expected)


def test_sketch_misclassified_triples(check):
    error_types = {(True, False): "missed", (False, True): "false_alarm"}
    misclassified = [
        (t, error_types[labels], z)
        for t, z in SUMS.items()
        if (labels := verdicts(t, 200_000, 0.01)) in error_types
    ]
    expected = [
        (*t, error, estimate(z), 200_000 + margin(t[0], len(z)), variance(z))
        for t, error, z in misclassified
    ]
    check("sketch_misjudged_triples", expected)


def test_increment_sketch_counts(check):
    # The mean vector sum is 500, so the margin is 11,250. Triples with d have variance 1,000,000; the other has 0.
    amounts = [("a", 0), ("b", 0), ("c", 0), ("d", 1500), ("d", 500)]
    increments = [
        (k, 1, name, 0, amount, START, START)
        for k, (name, amount) in enumerate(amounts)
    ]
    catalogue = [(1, "feed", None, None, 2, START)]
    check(
        "increment_sketch_counts",
        [(1, 1, 3)],
        vector_increments=increments * 2,
        vector_sets=catalogue,
    )


def test_listed_triple_contributions(check):
    members = [
        (entry[0], name, VECTORS[entry[1], name], z)
        for entry, z in LISTED_TRIPLE_SUMS.items()
        for name in entry[2:]
    ]
    expected = [
        (k, name, Fraction(dot(x, z), len(z)) - mean(x) * mean(z), variance(z))
        for k, name, x, z in members
    ]
    check("listed_triple_contributions", expected)


def test_listed_triple_history(check):
    changes = defaultdict(dict)
    for _, set_id, name, deleted, vec, time, _ in sorted(TABLES["vector_revisions"]):
        if deleted or vec and None not in vec:
            changes[time][set_id, name] = None if deleted else vec
    times = [None, *sorted(changes)]
    snapshots = list(
        accumulate((changes[time] for time in times[1:]), dict.__or__, initial=VECTORS)
    )
    expected = []
    for entry in TABLES["listed_triples"]:
        variances = [
            (members := get_member_vectors(entry, snapshot))
            and variance(brute_force.summed(members))
            for snapshot in snapshots
        ]
        runs = [
            (next(run)[0], value)
            for value, run in groupby(zip(times, variances), key=lambda pair: pair[1])
        ]
        periods = [
            (start, end, v)
            for (start, v), (end, _) in zip(runs, [*runs[1:], (None, None)])
            if v is not None
        ]
        expected += [
            (entry[0], number, *period, period[2] <= 410)
            for number, period in enumerate(periods, start=1)
        ]
    check("listed_triple_history", expected)


def test_period_ends_only_when_variance_changes_or_becomes_undefined(check):
    days = [START + timedelta(days=day) for day in range(5)]
    changes = [(0, "a", [5, 7]), (1, "a", [0, 0]), (1, "b", [2, 0])]
    changes += [(2, "c", None), (3, "c", [1, 1]), (4, "c", [0, 99])]
    revisions = [
        (k, 1, name, vec is None, vec, days[day], START)
        for k, (day, name, vec) in enumerate(changes)
    ]
    stored = [(1, "a", [0, 2]), (1, "b", [0, 0]), (1, "c", [0, 0])]
    periods = [
        (1, None, days[2], 1.0, True),
        (2, days[3], days[4], 1.0, True),
        (3, days[4], None, 48.5**2, False),
    ]
    tables = {
        "stored_vectors": stored,
        "vector_revisions": revisions,
        "listed_triples": [(7, 1, "c", "a", "b")],
    }
    check("listed_triple_history", [(7, *period) for period in periods], **tables)
