"""Convert raw documents to training tokens: filter by language, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the output of the previous stage and the data directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from vecgroups.llm import bpe
from vecgroups.llm.jaccard import drop_near_duplicates
from vecgroups.llm.jobs import RECIPE
from vecgroups.llm.language import filter_known_languages, train_language_filters
from vecgroups.llm.mixing import DatasetMix
from vecgroups.llm.secret_scan import redact_secrets
from vecgroups.llm.tables import read_corpus_table
from vecgroups.sources.workspace import release_checkpoints, settle_as_table, tidy_step


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. Unlabelled documents can pass the filter, but a
    corpus with no labels at all has no known languages and produces an empty result.
    """
    return filter_known_languages(docs, train_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return redact_secrets(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, then shuffle them into shards."""
    return DatasetMix(docs, RECIPE).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Fail if the ids do not decode to the original text."""
    return bpe.encode(docs, verify=True).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and deleted once the
    next stage's output has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with tidy_step(spark) as retain:
            previous_docs, docs = docs, retain(
                settle_as_table(stage(spark, docs, sf_dir))
            )
        release_checkpoints(previous_docs)
    return docs
