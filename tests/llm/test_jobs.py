"""Contract tests for corpus jobs and operators: empty inputs, column name collisions and SQL parity."""

import inspect

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_table, run_sql
from tests.llm.samples import collect_sorted, random_text, read_table_rows
from vecgroups import cli
from vecgroups.llm import bpe, jobs, statements
from vecgroups.llm.jaccard import near_duplicate_classes
from vecgroups.llm.language import identify_language, train_language_filters
from vecgroups.llm.license_scan import find_licenses
from vecgroups.llm.quality import judge_quality
from vecgroups.llm.secret_scan import find_secrets
from vecgroups.llm.tables import SCHEMAS
from vecgroups.operators import skew

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]


def identify_own_language(docs):
    return identify_language(
        docs, train_language_filters(docs.withColumn("lang", lit("xx")))
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "operator",
    [
        find_secrets,
        find_licenses,
        near_duplicate_classes,
        bpe.encode,
        identify_own_language,
        judge_quality,
    ],
)
def test_overwrites_conflicting_columns_and_preserves_others(
    as_docs, monkeypatch, operator
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    docs = as_docs([random_text(60), random_text(60), None]).coalesce(1)
    baseline_df = operator(docs)
    output_cols = set(baseline_df.columns) - set(docs.columns)
    extra_cols = ["digest", "node", "salt", "shards", "a.b", "col"]
    actual_df = operator(
        docs.withColumns(
            {name: lit("own") for name in [*map(str.upper, output_cols), *extra_cols]}
        )
    )
    expected = [
        {**row.asDict(), **dict.fromkeys(extra_cols, "own")}
        for row in collect_sorted(baseline_df)
    ]
    assert [row.asDict() for row in collect_sorted(actual_df)] == expected


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.group_near_duplicates, statements.NEAR_DUPLICATE_CLASSES_SQL),
        (jobs.archive_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["near_duplicates", "archive"],
)
def test_job_matches_reference_sql(spark, larger_sample_dir, job, statement):
    assert_same_table(
        job(spark, larger_sample_dir).toArrow(), run_sql(statement, larger_sample_dir)
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    cli.main(
        [
            "archive_pages",
            sample_dir,
            f"{tmp_path}/out",
            "--archive-dir",
            f"{tmp_path}/an archive",
        ],
        [jobs],
    )
    assert (
        len(read_table_rows(sample_dir, "pages"))
        == spark.read.parquet(f"{tmp_path}/out/result").count()
    )
    assert list(tmp_path.glob("an archive*/warc/*.warc.gz"))
