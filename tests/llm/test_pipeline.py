"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.llm.samples import random_text
from vecgroups.llm import bpe
from vecgroups.llm.tables import SCHEMAS
from vecgroups.sources.workspace import get_checkpoint_dir

CLEAN_TEXTS = {i: random_text(100, seed=i) for i in range(120)}
# The password is a fake test value.
TEXTS = CLEAN_TEXTS | {0: CLEAN_TEXTS[0] + " password=not-a-real-one"}
TEXTS |= {
    200: CLEAN_TEXTS[3],
    201: CLEAN_TEXTS[6] + " more",
    202: None,
    203: "",
    204: "12 34",
    205: "zzyzx qjvk " * 20,
}


def make_corpus_df(spark, texts):
    rows = [
        (i, text, "xx" if i < 100 else None, "abc"[i % 3], len(text or ""))
        for i, text in texts.items()
    ]
    return spark.createDataFrame(rows + rows[9:10], SCHEMAS["documents"])


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = make_corpus_df(spark, TEXTS).selectExpr(
        "*", "1 AS lang_pred", "2 AS component_id", "3 AS secrets", "4 AS shard"
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = docs.collect()

    assert sorted(row.doc_id for row in results["language_id"]) == sorted(
        [*CLEAN_TEXTS, 9, 200, 201]
    )
    assert sorted(row.doc_id for row in results["near_duplicates"]) == sorted(
        CLEAN_TEXTS
    )
    redacted = CLEAN_TEXTS | {0: CLEAN_TEXTS[0] + " [REDACTED]"}
    assert {row.doc_id: (row.text, row.n_chars) for row in results["secret_scan"]} == {
        i: (text, len(text)) for i, text in redacted.items()
    }
    assert Counter(row.source for row in results["mixing"]) == {
        "a": 75,
        "b": 30,
        "c": 15,
    }
    decoded = Counter((row.doc_id, row.decoded) for row in bpe.decode(docs).collect())
    assert decoded == Counter(
        (row.doc_id, redacted[row.doc_id]) for row in results["mixing"]
    )


def test_run_handles_long_text_and_removes_intermediate_checkpoints(spark, tmp_path):
    def list_checkpoint_files():
        return {str(path) for path in Path(get_checkpoint_dir(spark)).rglob("part-*")}

    make_corpus_df(spark, {1: random_text(200_000)}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    files_before = list_checkpoint_files()
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [row.decoded for row in bpe.decode(result_df).collect()] == [
        random_text(200_000)
    ]
    assert {f"file://{path}" for path in list_checkpoint_files() - files_before} == set(
        result_df.inputFiles()
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_corpus_df(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
