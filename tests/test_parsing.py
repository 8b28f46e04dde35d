"""Fuzz tests for line parsing, using randomly corrupted synthetic input."""

import random
import re

import pytest

from tests.comparing import assert_same_rows, assert_same_table, run_statement
from tests.datasets import START, write_tables
from vecgroups import read_vectors
from vecgroups.operators.parsing import parse_lines, rejected_lines
from vecgroups.plans import loading
from vecgroups.sources.text_files import read_lines

WHITESPACE = " \t\n\x0b\f\r"
FUZZ_TOKENS = [
    *" \t\x0b\f,,;;+-0019.eEx#\\'\x00\x1c\x7f\x85\xa0",
    "2147483647",
    "2147483648",
    "0" * 12,
]
FUZZ_TOKENS += [
    "\N{ARABIC-INDIC DIGIT THREE}",
    "\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]


def corrupted_lines(count):
    rng = random.Random(0)
    for _ in range(count):
        tokens = list(rng.choice(["a,1;22;-3", "7,5", ",", ""]))
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(tokens))
            tokens[index : index + rng.randint(0, 1)] = [rng.choice(FUZZ_TOKENS)]
        fields = [
            rng.choice(["{}"] * 8 + ['"{}"', '"{},"']).format(field)
            for field in "".join(tokens).split(",")
        ]
        yield ",".join(fields) + rng.choice(["", "", "\r"])


LINES = [*corrupted_lines(6000), "long," + ";".join([" +1"] * 200_000)]


def reference_parse_line(line):
    """Return ``(id, vec)`` for a well-formed line, or ``(reason, token_no, line)`` otherwise."""
    vector_id, *rest = line.strip(WHITESPACE).split(",")
    if not rest or not vector_id:
        return "no_id" if rest else "no_list" if vector_id else "blank", None, line
    tokens = [token.strip(WHITESPACE) for token in rest[0].split(";")]
    for reason, is_valid in (
        ("bad_token", re.compile("[+-]?[0-9]+").fullmatch),
        ("out_of_range", lambda token: -(2**31) <= int(token) < 2**31),
    ):
        if invalid_indices := [
            index for index, token in enumerate(tokens) if not is_valid(token)
        ]:
            return reason, invalid_indices[0], line
    return vector_id, [int(token) for token in tokens]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [(line_no % 150, line_no, line, START) for line_no, line in enumerate(LINES)]
    return write_tables(tmp_path_factory.mktemp("corrupted"), vector_lines=rows)


def test_every_line_is_parsed_or_rejected_with_first_error(spark, data_dir):
    lines_df = read_lines(spark, data_dir)
    expected = [
        (line_no % 150, line_no, *reference_parse_line(line))
        for line_no, line in enumerate(LINES)
    ]
    assert_same_rows(
        parse_lines(lines_df).collect() + rejected_lines(lines_df).collect(), expected
    )


@pytest.mark.parametrize("job", [loading.load_vector_csv, loading.infer_file_schemas])
def test_csv_jobs_match_reference_sql(spark, data_dir, job):
    assert_same_table(
        job(spark, data_dir).toArrow(), run_statement(job.__name__, data_dir)
    )


def test_read_vectors_respects_duplicate_id_policy_and_strict_mode(spark, tmp_path):
    path = tmp_path / "1.csv"
    path.write_text("a,1;2\na,3;4\nb,x\n")
    assert read_vectors(spark, str(path)).collect() == [(1, "a", [3, 4])]
    assert read_vectors(spark, str(path), repeated="sum").collect() == [
        (1, "a", [4, 6])
    ]
    with pytest.raises(ValueError, match="set 1 has the id 'a' on 2 lines"):
        read_vectors(spark, str(path), repeated="fail")
    with pytest.raises(ValueError, match="line 3 of set 1 .* bad_token"):
        read_vectors(spark, str(path), strict=True)
