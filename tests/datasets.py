"""Input tables for the tests. All rows are synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq

INT32_MAX = 2**31 - 1
INT32_MIN = -(2**31)
# Daylight saving time starts the following night in the test session's time zone.
START = datetime(2025, 3, 8, 12)

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_VEC = pa.list_(_INT)
COLUMNS = {
    "vector_sets": dict(
        set_id=_LONG,
        form=_TEXT,
        file_path=_TEXT,
        declared_count=_INT,
        declared_length=_INT,
        created_at=_TIME,
    ),
    "vector_lines": dict(set_id=_LONG, line_no=_LONG, line=_TEXT, received_at=_TIME),
    "stored_vectors": dict(set_id=_LONG, id=_TEXT, vec=_VEC),
    "vector_revisions": dict(
        revision_id=_LONG,
        set_id=_LONG,
        id=_TEXT,
        deleted=pa.bool_(),
        vec=_VEC,
        revised_at=_TIME,
        received_at=_TIME,
    ),
    "vector_increments": dict(
        increment_id=_LONG,
        set_id=_LONG,
        id=_TEXT,
        pos=_INT,
        amount=_INT,
        event_time=_TIME,
        received_at=_TIME,
    ),
    "listed_triples": dict(
        entry_id=_LONG, set_id=_LONG, id_a=_TEXT, id_b=_TEXT, id_c=_TEXT
    ),
    "search_requests": dict(
        request_id=_LONG,
        set_id=_LONG,
        approach=_TEXT,
        side=_TEXT,
        tau=_LONG,
        epsilon=pa.float64(),
        submitted_at=_TIME,
    ),
    "embeddings": dict(vec_id=_LONG, embedding=pa.list_(pa.float32())),
}

# Ids that expose bugs in concatenation, trimming, normalization and sorting.
EDGE_CASE_IDS = [
    "A",
    "BC",
    "D",
    "AB",
    "C",
    "7",
    "007",
    "NULL",
    "a b",
    "ab",
    "\u00e9",
    "e\u0301",
    "\uff21",
]
EDGE_CASE_IDS += ["\U0001f600", "\ufeffX", "tail ", "back\\slash", "#1", "x" * 300]

MALFORMED_LINES = [
    None,
    "",
    " \t",
    "\r",
    "id,values",
    "nocomma",
    "1;2;3",
    ",1;2;3",
    " ,1;2;3",
    "E1,",
    "E2, ",
]
MALFORMED_LINES += [
    "T1,1;;3",
    "T2,1;2;",
    "T3,1;two;3",
    "T4,1;2.0;3",
    "T5,1;\uff14;3",
    "T6,1;2 2;3",
    "T7,1;+-2;3",
]
MALFORMED_LINES += [
    "T8,1;\x002;3",
    "T9,1;2;3\u2028",
    "TA,1;\u00a02;3",
    "TB,1e3;2;3",
    "TC,-;2;3",
    "TD,1_0;2;3",
]
MALFORMED_LINES += [
    f"R1,1;{INT32_MAX + 1};3",
    f"R2,{INT32_MIN - 1};2;3",
    f"R3,1;2;{'9' * 50}",
    f"R4,{'9' * 12};x;3",
]

EDGE_CASE_LINES = [
    "  P1,1;2;3",
    "P2 , 4 ;\t5\x0b;\x0c6\r",
    "S1,+7;-8;-0",
    f"Z1,{'0' * 30}9;010;+0011",
]
EDGE_CASE_LINES += [
    '"Q1","1;2;4"',
    '"Q,2",3;2;1',
    '"Q3",9;9;1\r',
    '"Q4\\",5;5;6',
    '"",1;1;1',
    "X1,5;5;5,extra,",
]
EDGE_CASE_LINES += [
    f"W1,{INT32_MAX};{INT32_MIN};0",
    "N1,1,2,3",
    "P1,9;1;5",
    "P1,9;1;5",
    "S1,broken",
    "X1,1;2",
]


def as_table(table_name, rows) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named input table."""
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))


def write_tables(folder, **rows_by_table) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in COLUMNS:
        pq.write_table(
            as_table(table_name, rows_by_table.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def random_vector_set(set_id, count, length, low=1, high=99, prefix="v"):
    """Generate ``(set_id, id, vec)`` rows with uniformly random vectors."""
    rng = random.Random(f"{set_id}/{count}/{length}")
    vectors = ([rng.randint(low, high) for _ in range(length)] for _ in range(count))
    return [(set_id, f"{prefix}{i}", vec) for i, vec in enumerate(vectors)]


def chained_vector_set(set_id, n_triples, length):
    """Generate a chain of constant-sum triples, each sharing one vector with the next, with shuffled ids."""
    rng = random.Random(set_id)
    vectors = [[rng.randint(-999, 999) for _ in range(length)]]
    for _ in range(n_triples):
        next_vec = [rng.randint(-999, 999) for _ in range(length)]
        vectors += [next_vec, [-x - y for x, y in zip(vectors[-1], next_vec)]]
    rng.shuffle(vectors)
    return [(set_id, f"c{i}", vec) for i, vec in enumerate(vectors)]


def edge_case_vectors():
    """Generate valid vectors covering ties, variances at thresholds, sketch collisions and extreme values."""
    rng = random.Random(1)
    rows = [
        (1, vec_id, vec)
        for vec_id, (_, _, vec) in zip(
            EDGE_CASE_IDS, random_vector_set(1, len(EDGE_CASE_IDS), 4, 1, 40)
        )
    ]
    rows += random_vector_set(1, 5, 2, 1, 40, prefix="short")
    # When summed with two constant vectors, each of these has a variance exactly equal to a threshold.
    on_threshold = [
        [6, -6, 2, -2],
        [10, -10, 0, 0],
        [20, -20, 20, -20],
        [28, -28, 6, -6],
    ]
    on_threshold += [
        [600, -600, 200, -200],
        [1000, -1000, 1000, -1000],
        [0, 0, 0, 0],
        [0, 0, 0, 0],
    ]
    rows += [
        (2, f"t{k}", [x - min(vec) for x in vec]) for k, vec in enumerate(on_threshold)
    ]
    rows += [(3, f"t{k}", vec) for k, vec in enumerate(on_threshold)]
    rows += random_vector_set(4, 7, 1)
    extremes = [INT32_MAX, INT32_MIN, INT32_MAX - 1, 0, 1]
    rows += [(5, f"x{k}", [rng.choice(extremes) for _ in range(6)]) for k in range(9)]
    rows += [
        (5, f"near{k}", [INT32_MAX - rng.randint(0, 3) for _ in range(6)])
        for k in range(4)
    ]
    rows += random_vector_set(6, 7, 300, 0, INT32_MAX) + random_vector_set(
        7, 8, 600, -99, 900
    )
    rows += [
        (8, f"s{k}", [rng.choice([0] * 60 + [4000]) for _ in range(3000)])
        for k in range(6)
    ]
    rows += [(9, f"copy{k}", [1, 5, 9]) for k in range(8)] + random_vector_set(10, 2, 3)
    # Distinct variances that are indistinguishable at double precision.
    rows += [(-11, f"c{9 - k}", [INT32_MAX, -INT32_MAX, k, -k]) for k in range(6)]
    return rows


def edge_case_tables():
    rng = random.Random(2)

    def random_time():
        return START + timedelta(minutes=rng.randrange(3 * 24 * 60))

    vectors = edge_case_vectors()
    invalid = [
        (1, "null", None),
        (1, "empty", []),
        (1, "holed", [1, None, 3, 4]),
        (12, "only", None),
    ]
    unwritable = [
        (10, vec_id, [1, 2])
        for vec_id in ("", " lead", "\tlead", "a,b", 'a"b', "a\rb", "a\nb")
    ]
    stored = vectors + invalid + unwritable + [(13, "\ufeffalone", [1])]

    files = {
        20: MALFORMED_LINES + EDGE_CASE_LINES,
        21: [None, "junk"],
        22: ["1,2,3.5,,x", "-4,99999999999,1e3,", "+5,6,.5"],
    }
    files |= {
        23: ["a,1;2", "b,3;4"],
        24: ["a,1;2", "b,3;4"],
        25: [f"a,{INT32_MAX};1"] * 3,
        26: [None],
    }
    files[27] = ["\ufeffa,1;2", "many," + "1," * 25_000]
    for set_id, vec_id, vec in vectors:
        files.setdefault(set_id, []).append(f"{vec_id},{';'.join(map(str, vec))}")
    lines = [
        (key, 2 * k + 1, line, random_time())
        for key, file in files.items()
        for k, line in enumerate(file)
    ]

    declared_sizes = {
        20: (None, None),
        21: (2, 3),
        23: (2, 2),
        24: (2, 3),
        25: (1, 2),
        28: (0, 0),
        9: (None, 3),
    }
    vector_sets = [
        (key, "file", None, *sizes, START) for key, sizes in declared_sizes.items()
    ]
    vector_sets += [
        (4, "FILE", None, None, None, START),
        (7, "file", None, 9, None, START),
    ]
    feed_lengths = {30: 3, 31: 600, 32: 0, 33: None, 34: 1}
    vector_sets += [
        (key, "feed", None, None, length, START) for key, length in feed_lengths.items()
    ]

    changes = [
        (key, vec_id, rng.random() < 0.3, vec[::-1])
        for key, vec_id, vec in rng.choices(vectors, k=45)
    ]
    changes += [
        (key, vec_id, False, [x - 1 for x in vec]) for key, vec_id, vec in vectors[:2]
    ]
    changes += [
        (1, "new", False, [5, 5, 5, 5]),
        (1, "holed", False, [4, 3, 2, 1]),
        (1, "D", False, [1, 9]),
    ]
    changes += [
        (1, "unknown", True, None),
        (1, "AB", False, None),
        (1, "C", False, []),
        (14, "z", False, [None]),
    ]
    changes += [(15, vec_id, False, [1, 2]) for vec_id in "abc"] + [
        (9, "copy0", False, [1, 5, 9])
    ]
    revisions = [
        (k, *row, START + timedelta(hours=k % 2), random_time())
        for k, row in enumerate(changes)
    ]

    increments = []
    for increment_id in range(400):
        occurred_at = random_time()
        delay = timedelta(
            hours=rng.choice([-1, 0, 23, 24, 24, 70]), microseconds=rng.choice([0, 1])
        )
        set_id = rng.choice([30, 30, 30, 31, 31, 32, 33, 34, 35])
        amounts = (
            [INT32_MAX, INT32_MAX, INT32_MIN, 7] if set_id == 31 else [-4, 0, 1, 4]
        )
        vec_id, amount = rng.choice([*"abcdeA", None]), rng.choice(amounts * 3 + [None])
        pos = rng.choice([0, 0, 1, 1, 2, 2, 3, 272, 599, 600, -1, None])
        event_time = None if increment_id % 17 == 0 else occurred_at
        increments.append(
            (increment_id, set_id, vec_id, pos, amount, event_time, occurred_at + delay)
        )
    increments += [
        (400 + k, 30, "cancels", 1, amount, START, random_time())
        for k, amount in enumerate((5, -5))
    ]

    ids_by_set = {
        key: [vec_id for row_key, vec_id, _ in stored if row_key == key]
        for key, _, _ in stored
    }
    ids_by_set |= {key: list("abcdeA") for key in (30, 31, 34, 99)}
    entries = [
        (key, *rng.choices([*ids, None, "?"], k=3))
        for key, ids in ids_by_set.items()
        for _ in range(14)
    ]
    entries += [
        (key, *rng.choices(ids, k=2), None)
        for key, ids in ids_by_set.items()
        for _ in range(5)
    ]
    entries += [(3, *ids) for ids in combinations(ids_by_set[3], 3)]

    epsilons = [0.01, 0.3, 0.9999, 1e-300, 5e-324]
    searches = [
        (key, "exact", *rest, None)
        for key in (2, 5)
        for rest in product(["low", "high"], [0, 20, 10**6])
    ]
    searches += [
        (key, "sketch", *rest)
        for key in (1, 7, 8)
        for rest in product(["low", "high"], [400], epsilons)
    ]
    searches += [
        (5, "exact", side, tau, 1.5)
        for side, tau in product(["low", "high"], [2**63 - 1, -(2**63)])
    ]
    searches += [
        (7, "sketch", "low", 400, epsilon)
        for epsilon in (None, 0.0, -0.1, 1.0, float("nan"), 0.01)
    ]
    searches += [
        (2, "EXACT", "low", 1, None),
        (2, "exact", None, 1, None),
        (2, None, "low", 1, 0.1),
    ]
    searches += [
        (2, "exact", "low", None, None),
        (99, "exact", "low", 1, None),
        (12, "sketch", "low", 1, 0.1),
    ]

    embeddings = [
        [rng.uniform(-0.3, 0.3) for _ in range(length)] for length in [4] * 12 + [3] * 4
    ]
    embeddings += [
        embeddings[0],
        None,
        [],
        [0.1, None],
        [float("nan")],
        [float("inf")],
        [-0.0004, 0.0, -0.0, 0.001],
    ]
    embeddings += [[2147483.5], [2147483.75], [-2147483.5], [-2147483.75], [3e38]]

    rng.shuffle(lines)
    return {
        "vector_sets": vector_sets,
        "vector_lines": lines,
        "stored_vectors": stored,
        "vector_revisions": revisions + revisions[::7],
        "vector_increments": increments + increments[::9],
        "listed_triples": [
            (entry_id, *entry) for entry_id, entry in enumerate(entries)
        ],
        "search_requests": [
            (request_id, *search, START) for request_id, search in enumerate(searches)
        ],
        "embeddings": list(enumerate(embeddings, start=-3)),
    }
