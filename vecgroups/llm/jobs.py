"""End-to-end jobs. Each runs one operator on a table in the data directory and returns a per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    sha1,
    sha2,
    size,
)

from vecgroups.llm import bpe
from vecgroups.llm.jaccard import near_duplicate_classes
from vecgroups.llm.language import identify_language, train_language_filters
from vecgroups.llm.license_scan import find_licenses
from vecgroups.llm.mixing import DatasetMix, Recipe, cyclic_weight_schedule
from vecgroups.llm.neighbours import near_duplicate_vectors
from vecgroups.llm.quality import fit_bands, judge_quality
from vecgroups.llm.secret_scan import PATTERN_KINDS, format_spans, find_secrets
from vecgroups.llm.tables import read_corpus_table
from vecgroups.llm.warc import read_archive, write_archive
from vecgroups.sources.workspace import new_checkpoint_path

# Notices whose counts and positions are also listed separately in the license report.
BASE_NOTICES = ("under the MIT license", "Apache License, Version 2", "CC BY-NC")
RECIPE = Recipe(cyclic_weight_schedule(5, 2, 1))
N_FOLDS = 4
HELD_OUT_FOLD = 2


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document.

    Returns ``doc_id``; the pattern match counts ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, the
    digest of those matches' spans; all ``spans``; and ``n_confirmed``, the number of validated keys and tokens.
    """
    scanned = find_secrets(read_corpus_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*PATTERN_KINDS)))
        .cast("bigint")
        .alias("n_confirmed"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document.

    Returns ``doc_id`` and ``n_words``; the base notices' match count ``n_base``, word offsets ``first_word`` and
    ``last_word``, and ``base_labels``; all ``labels``; the confidence ``score``; and the license ``terms``.
    """
    scanned = find_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "licenses", lambda finding: finding.phrase.isin(*BASE_NOTICES)
    )

    def format_labels(findings: Column) -> Column:
        return array_join(array_sort(array_distinct(findings["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_findings).cast("bigint").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("license_confidence").alias("score"),
        col("license_terms").alias("terms"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the connected component.
    """
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix document sources using cyclic weights 5, 2 and 1, with at most three epochs per source.

    Returns ``doc_id``, ``size`` in words, ``source`` with its ``source_size`` and ``target``, and ``taken``,
    the number of words sampled from the document, including repeats.
    """
    return DatasetMix(read_corpus_table(spark, data_dir, "documents"), RECIPE).report()


def archive_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive and read each one back by URL.

    Returns ``page_id``, ``payload_bytes``, the SHA-1 ``payload_digest``, ``record_type`` and ``refers_to``, the
    original page of a revisit record. ``archive_dir`` defaults to a path under ``spark.checkpoint.dir``.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    output_dir = archive_dir or new_checkpoint_path(spark, "archive")
    write_archive(pages, output_dir)
    return read_archive(pages, output_dir).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def check_tokenization(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Run a BPE encode/decode round trip on each document.

    Returns ``doc_id``, ``n_tokens``, the digest ``ids_sha256`` of the token ids as little-endian unsigned
    32-bit integers, and the digest ``decoded_sha256`` of the decoded bytes.
    """
    tokenized = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), ranks_file
    )
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return tokenized.withColumns(digests).select("doc_id", "n_tokens", *digests)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters on three of four folds and predict the language of every document.

    Returns ``doc_id``, the ``held_out`` flag, ``lang_pred`` and its ``score``. A document with a null id
    has no fold, so it is in neither the training set nor the held-out set.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    predictions = identify_language(
        docs, train_language_filters(docs.filter(fold != HELD_OUT_FOLD))
    )
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity of at least 0.98 and flag one per cluster to keep.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the search's ``audited_recall``.
    """
    clusters = near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality using word statistics and compression ratio relative to the corpus.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, the ``kept`` flag, the rejection ``reason`` and the compression ``ratio``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = judge_quality(docs, fit_bands(docs))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *stat_cols, "base_failed", "kept", "reason", "ratio"
    )
