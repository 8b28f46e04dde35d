"""Jobs that load files, feeds and float tables as integer vectors, and export vectors to files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from vecgroups import defaults
from vecgroups.functions.text import format_line, is_round_trip_safe_id
from vecgroups.operators import parsing, validation
from vecgroups.operators.increments import IncrementStats, build_vectors_from_increments
from vecgroups.operators.skew import range_pruned_semi_join
from vecgroups.operators.vectors import to_dense, quantised, whole
from vecgroups.plans.inputs import read_validated_increments
from vecgroups.sources import text_files
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.parts import PartStore
from vecgroups.sources.tables import contains_tables, read_table, ensure_min_partitions
from vecgroups.sources.text_files import read_lines
from vecgroups.sources.workspace import defaulting, tidy_step


def load_vector_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load headerless CSV files into a typed table with one row per valid line.

    Quoted fields are unquoted and duplicate ids are kept. If the input is a landing table, its lines are
    first written back to files. Writes ``vectors``, with each row's ``line_no`` in its file, and reports
    the number of rejected lines.

    Returns ``set_id, id, vec`` for every valid line, with the id as it was written.
    """
    output = OutputWriter(spark, "load_vector_csv", output_dir)
    input_dir = data_dir
    if contains_tables(spark, data_dir):
        input_dir = output.path("files")
        text_files.write_in_order(
            read_table(spark, data_dir, "vector_lines").dropna(subset="line"), input_dir
        )
    with defaulting(spark, text_files.SMALL_FILE_SETTINGS), tidy_step(spark):
        lines = text_files.read_numbered_text(spark, input_dir)
        observation = Observation()
        observed_lines = lines.observe(observation, F.count("*").alias("n_lines"))
        vectors = output.write(
            "vectors", parsing.parse_csv_lines(observed_lines), n_vectors=F.count("*")
        )
        output.report(
            n_rejected=observation.get["n_lines"] - output.figures["n_vectors"]
        )
    return vectors.drop("line_no")


def load_vector_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw lines into a vector table, deduplicating by id and keeping the last well-formed line.

    Writes ``vectors`` and reports the numbers of rejected and superseded lines.

    Returns ``set_id, id, line_no, vec`` for every id; ``line_no`` identifies the retained line.
    """
    output = OutputWriter(spark, "load_vector_lines", output_dir)
    lines = read_lines(spark, data_dir)
    vectors = output.write(
        "vectors", parsing.latest_vectors(lines), **parsing.line_count_aggregates()
    )
    output.report(n_rejected=parsing.count_rejected(lines, output.figures))
    return vectors.drop("n_versions")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load permissively and return each malformed line with its rejection reason, so it can be fixed upstream.

    Writes ``quarantine`` and ``vectors``, and fails unless their row counts sum to the input line count.

    Returns ``set_id, line_no, reason, token_no, line`` for every rejected line. The reason is the first
    match among blank, no_list, no_id, bad_token and out_of_range; the last two set the zero-based ``token_no``.
    """
    output = OutputWriter(spark, "quarantine_bad_lines", output_dir)
    lines = read_lines(spark, data_dir)
    rejected = output.write(
        "quarantine", parsing.rejected_lines(lines), n_rejected=F.count("*")
    )
    output.write("vectors", parsing.parse_lines(lines), n_accepted=F.count("*"))
    n_lines = lines.count()
    n_accepted = output.figures["n_accepted"]
    n_rejected = output.figures["n_rejected"]
    if n_accepted + n_rejected != n_lines:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_rejected} rejected of {n_lines} lines"
        )
    output.report(n_lines=n_lines)
    return rejected


def validate_vector_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load strictly, rejecting an entire file if it has any error or does not match its catalogue entry.

    Writes the ``validation`` results and the ``vectors`` of the accepted files.

    Returns ``set_id, n_lines, n_rejected, first_rejected, n_ids, n_repeated_ids, n_lengths, accepted`` for
    every file in the catalogue.
    """
    output = OutputWriter(spark, "validate_vector_files", output_dir)
    lines = ensure_min_partitions(read_table(spark, data_dir, "vector_lines"))
    validation_results = validation.validate_files(
        lines, read_table(spark, data_dir, "vector_sets")
    )
    validation_results = output.write("validation", validation_results)
    accepted_lines = range_pruned_semi_join(
        lines, validation_results.filter("accepted"), ["set_id"]
    )
    output.write("vectors", parsing.parse_lines(accepted_lines))
    return validation_results


def sum_repeated_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files in which lines with the same id are partial vectors, and sum them element-wise.

    Vectors of different lengths are aggregated separately. Writes ``vectors``.

    Returns ``set_id, id, n, n_lines, vec`` for every id and length, with 64-bit elements.
    """
    summed = parsing.sum_vectors_by_id(read_lines(spark, data_dir))
    return OutputWriter(spark, "sum_repeated_ids", output_dir).write("vectors", summed)


def preview_vector_files(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Preview the first ``count`` vectors of every file.

    Returns ``set_id, line_no, id, vec`` for those lines; malformed lines do not count towards the limit.
    """
    return parsing.first_vectors(read_lines(spark, data_dir), count)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema, to detect files that do not consist of two string fields.

    Returns ``set_id, field_no, field_type, n_values`` for every field, numbered from 0. The type is the
    first of int, bigint, double and string that can represent all its non-empty values.
    """
    return validation.infer_field_types(read_lines(spark, data_dir))


def export_vector_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored vectors as text files in the loaders' input format, and return their lines.

    Invalid vectors and ids that would not round-trip are skipped and counted. Each run publishes a new
    version under ``files``, which replaces the previous version once it is complete.

    Returns ``set_id, id, line`` as read back from the files.
    """
    output = OutputWriter(spark, "export_vector_files", output_dir)
    stored = read_table(spark, data_dir, "stored_vectors")
    exportable = whole(stored).filter(is_round_trip_safe_id(col("id")))
    lines = ensure_min_partitions(exportable).withColumn(
        "line", format_line(col("id"), col("vec"))
    )
    export_dir = PartStore(spark, output.path("files")).publish(
        lambda path: text_files.write_text(lines, path)
    )
    n_exported = exportable.count()
    output.report(
        folder=export_dir, n_exported=n_exported, n_skipped=stored.count() - n_exported
    )
    exported_lines = text_files.read_text(spark, export_dir).filter(
        col("line") != text_files.SPACER_LINE
    )
    return exported_lines.select(
        "set_id", substring_index("line", ",", 1).alias("id"), "line"
    )


def vectors_from_increments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a feed's increments and sum them into dense vectors of the declared length.

    Writes ``vectors``, and the ``invalid`` increments with their validation errors.

    Returns ``set_id, id, vec, n_increments`` for every id with a valid increment.
    """
    output = OutputWriter(spark, "vectors_from_increments", output_dir)
    increments = read_validated_increments(spark, data_dir)
    stats = IncrementStats(increments, detailed=True)
    output.write("invalid", stats.invalid)
    vectors = to_dense(build_vectors_from_increments(increments, stats))
    return output.write(
        "vectors", vectors.select("set_id", "id", "vec", "n_increments")
    )


def quantise_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scale: float = defaults.EMBEDDING_SCALE,
) -> DataFrame:
    """Quantise float embeddings to integer vectors by multiplying each element by ``scale`` and flooring.

    Writes ``vectors`` and reports the number of rows that could not be quantised.

    Returns ``vec_id, vec`` for every embedding whose scaled elements all fit in 32 bits.
    """
    output = OutputWriter(spark, "quantise_embeddings", output_dir)
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = output.write(
        "vectors", quantised(embeddings, scale), n_vectors=F.count("*")
    )
    output.report(n_skipped=embeddings.count() - output.figures["n_vectors"])
    return vectors
