"""Shared test data and helpers. All texts are synthetic."""

import random

import pyarrow.parquet as pq

SYLLABLES = [
    "an",
    "ble",
    "con",
    "de",
    "er",
    "ing",
    "ly",
    "ment",
    "or",
    "re",
    "st",
    "the",
    "tion",
    "un",
    "wh",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "x",
    "\0",
    "a\u00a0b\u2003c\x1cd",
    "İSTANBUL ſ K 😀 日本語",
    "y" * 70_000,
]


def random_text(n_words, seed=0, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
