"""Write pages to WARC files with a capture index, and read them back by URL."""

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
)

from vecgroups.llm.archive_files import Row, map_rows, gzip_member_reader, new_file
from vecgroups.llm.capture_index import (
    BLOCK_LINES,
    LOCATION_SCHEMA,
    lookup_captures,
    percent_encode_url,
    url_key,
    write_index,
)
from vecgroups.llm.warc_records import (
    REVISIT_PROFILE,
    decode_record,
    encode_record,
    http_header,
    payload_digest,
    extract_payload,
)
from vecgroups.operators.skew import lookup_join
from vecgroups.sources import filesystem
from vecgroups.sources.workspace import settle_as_table, tidy_step

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 2**30
# Records in the same file segment are read sequentially by a single task.
SEGMENT_BYTES = 2**21


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write a record for each row of ``page_id, url, html`` under ``folder``, and index the records by URL.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the largest ``page_id`` is stored as a ``response`` and the others as
    ``revisit`` records that refer to it. Rows that tie for the largest id, such as duplicate rows, are all
    written as responses with the same record id. Null ids sort lowest, and a null URL is indexed as an empty
    string. Other columns are ignored, and empty input produces an empty archive.

    ``folder`` must be a new folder that all executors can access through PyArrow. Each record is a separate
    gzip member. The archive is committed once its index is complete, and consists only of the files listed
    in the index; retried tasks may leave orphan files.
    """
    spark = pages.sparkSession
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    if filesystem.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(
            f"{folder} is not empty and is kept; choose another folder"
        )
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    archive_id = uuid.uuid4()
    warc_dir = filesystem.qualify_path(spark, f"{folder}/warc")

    def write_files(rows: Iterator[Row]) -> Iterator[Row]:
        for first_row in rows:
            with new_file(warc_dir, ".warc.gz") as file:
                file.append(_file_header(file.name, date))
                for row in chain([first_row], rows):
                    location = file.append(_encode_page_record(row, date, archive_id))
                    metadata = {
                        name: row[name]
                        for name in ("url", "is_revisit", "shared_payload")
                    }
                    yield {
                        "key": url_key(row["url"] or ""),
                        "location": location,
                        **metadata,
                    }
                    if file.size >= file_bytes:
                        break

    with tidy_step(spark):
        schema = f"key string, url string, location {LOCATION_SCHEMA}, is_revisit boolean, shared_payload string"
        captures = settle_as_table(
            map_rows(
                _with_revisit_targets(pages, min_revisit_bytes), write_files, schema
            )
        )
        responses, revisits = captures.filter("NOT is_revisit"), captures.filter(
            "is_revisit"
        )
        originals = responses.dropna(subset="shared_payload").groupBy("shared_payload")
        revisits = lookup_join(
            revisits,
            originals.agg(F.min("location").alias("original")),
            ["shared_payload"],
        )
        captures = responses.unionByName(revisits, allowMissingColumns=True).drop(
            "is_revisit", "shared_payload"
        )
        write_index(
            captures, f"{folder}/index", f"{captured_at:%Y%m%d%H%M%S}", block_lines
        )


def read_archive(
    requested_urls: DataFrame, folder: str, url_col: str = "url", prefix: bool = False
) -> DataFrame:
    """Fetch all captures of ``requested_urls`` using range reads. If ``prefix`` is set, match by URL prefix.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` and ``refers_to``. For a revisit, ``refers_to``
    and ``payload`` are the ``page_id`` and payload of the original response. The job fails if a payload
    does not match the digest in its record.
    """
    warc_dir = filesystem.qualify_path(requested_urls.sparkSession, f"{folder}/warc")

    def read_records(captures: Iterator[Row]) -> Iterator[Row]:
        read = gzip_member_reader(warc_dir)
        for capture in captures:
            fields, block = decode_record(read(**capture["location"]))
            original_fields, block = (
                decode_record(read(**capture["original"]))
                if capture["original"]
                else ({}, block)
            )
            payload = extract_payload(block)
            if payload_digest(payload) != fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"the payload of the record at {capture['location']} is damaged"
                )
            yield {
                "page_id": json.loads(fields["Page-ID"]),
                "url": capture["url"],
                "record_type": fields["WARC-Type"],
                "payload": payload,
                "refers_to": json.loads(original_fields.get("Page-ID", "null")),
            }

    captures = lookup_captures(requested_urls, f"{folder}/index", url_col, prefix).drop(
        "key"
    )
    segment = expr(f"location.offset DIV {SEGMENT_BYTES}")
    # Set the partition count explicitly: AQE would coalesce by the size of the index rows, not of the WARC records.
    n_partitions = int(
        requested_urls.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    captures = captures.repartition(
        n_partitions, "location.file", segment
    ).sortWithinPartitions("location")
    schema = "page_id bigint, url string, record_type string, payload binary, refers_to bigint"
    return map_rows(captures, read_records, schema)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload`` and, for duplicate payloads, the digest and the id of the page that stores it."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    rows = pages.select(
        col("page_id").cast("bigint"), make_valid_utf8("url").alias("url"), payload
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    rows = rows.withColumn("sha256", sha2("payload", 256))
    shared = rows.filter(length("payload") >= min_revisit_bytes).groupBy("sha256")
    shared = shared.agg(
        F.max("page_id").alias("original_id"), count("*").alias("n_pages")
    ).filter("n_pages > 1")
    return lookup_join(rows, shared, ["sha256"], "left").selectExpr(
        *("page_id", "url", "payload", "original_id"),
        "n_pages IS NOT NULL AND NOT page_id <=> original_id AS is_revisit",
        "if(n_pages IS NULL, NULL, sha256) AS shared_payload",
    )


def _file_header(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    return encode_record(
        fields, b"software: vecgroups\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_page_record(page: Row, date: str, archive_id: uuid.UUID) -> bytes:
    payload = page["payload"]
    is_revisit = page["is_revisit"]
    # Derive a shared response's id from its payload digest so that every task computes the same id.
    response_id = (
        uuid.uuid5(archive_id, page["shared_payload"])
        if page["shared_payload"]
        else uuid.uuid4()
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(uuid.uuid4() if is_revisit else response_id).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(page["url"] or "about:blank"),
        "WARC-Payload-Digest": payload_digest(payload),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{response_id.urn}>" if is_revisit else None,
        "Page-ID": json.dumps(page["page_id"]),
        "Content-Type": "application/http;msgtype=response",
    }
    return encode_record(
        fields, http_header(payload) + (b"" if is_revisit else payload)
    )
