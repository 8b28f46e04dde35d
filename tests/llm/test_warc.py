"""Round-trip tests for WARC archives. All pages are synthetic."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.samples import random_text
from vecgroups.llm.capture_index import url_key
from vecgroups.llm.warc import read_archive, write_archive
from vecgroups.operators import skew

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (
            i,
            f"https://{'www.' * (i % 2)}site{i % 7}.example.org/{i}",
            random_text(40, i),
        )
        for i in range(100)
    ),
    *((100 + i, "http://busy.example.com/", LARGE) for i in range(40)),
    (140, "http://b.example.net/", LARGE),
    (140, "http://b.example.net/", LARGE),
    (None, "http://c.example.net/", LARGE),
    (150, "http://a.example.net/small", SMALL),
    (151, "http://a.example.net/small", SMALL),
    (152, None, None),
    (153, "", ""),
    (154, "no url\r\nWARC-Type: forged é", "WARC/1.1\r\n\r\n\0\r\n\r\n"),
    (155, "http://example.org.test/long", random_text(200_000)),
]


def expected_records(pages):
    def to_record(page_id, url, html):
        is_revisit = html == LARGE and page_id != 140
        return (
            page_id,
            url,
            "revisit" if is_revisit else "response",
            (html or "").encode(),
            140 if is_revisit else None,
        )

    return Counter(to_record(*page) for page in pages)


def fetch(spark, archive_dir, urls, prefix=False):
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return Counter(
        map(tuple, read_archive(urls_df, str(archive_dir), prefix=prefix).collect())
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive with many small files, index partitions and blocks, with broadcasting disabled."""
    archive_dir = tmp_path_factory.mktemp("archive")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = session.createDataFrame(PAGES, SCHEMA).withColumns(
        dict.fromkeys(["payload", "sha256", "key"], lit(0))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        write_archive(
            pages_df,
            str(archive_dir),
            datetime(2020, 1, 2, tzinfo=UTC),
            file_bytes=4000,
            block_lines=4,
        )
    return archive_dir


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://me@blog.example.org.:80", "org,example,blog)/"),
        ("https://example.org:8443/a b/é", "org,example:8443)/a%20b/%c3%a9"),
        ("http://192.0.2.1/?", "192.0.2.1)/"),
        ("http://[2001:db8::1]/", "[2001:db8::1])/"),
        ("example.org/a", "org,example)/a"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@given(st.text(alphabet="ab:/?#@[]. \né1"))
def test_url_key_is_printable_ascii_without_spaces(url):
    assert re.fullmatch("[!-~]+", url_key(url))


def test_all_pages_round_trip(spark, archive):
    assert fetch(spark, archive, [url for _, url, _ in PAGES]) == expected_records(
        PAGES
    )


def test_lookup_returns_only_matching_captures_across_index_blocks(spark, archive):
    urls = [
        "BUSY.example.com",
        "http://site1.example.org/1",
        "http://aaa/",
        "http://site1.example.org/",
        "http://zzz/",
    ]
    assert fetch(spark, archive, urls) == expected_records([PAGES[1], *PAGES[100:140]])


def test_prefix_lookup_returns_all_site_pages(spark, archive):
    assert fetch(
        spark, archive, ["site3.example.org"], prefix=True
    ) == expected_records(PAGES[3:100:7])


def test_files_are_valid_warc_and_revisits_reference_responses(archive):
    records = []
    for warc_file in archive.glob("warc/*"):
        with gzip.open(warc_file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2020-01-02T00:00:00Z"
                records.append(headers)
    response_ids = [
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    ]
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(response_ids), len(revisits)) == (len(PAGES) - 41, 41)
    assert all(
        revisit["WARC-Refers-To"] in response_ids
        and int(revisit["Content-Length"]) < 100
        for revisit in revisits
    )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame([], SCHEMA), str(archive))


def test_reads_only_requested_byte_range_and_detects_corruption(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES[:2], SCHEMA).coalesce(1), str(tmp_path))
    (warc_file,) = tmp_path.glob("warc/*")
    # Deliberately corrupt the last record.
    warc_file.write_bytes(warc_file.read_bytes()[:-20] + bytes(20))
    assert fetch(spark, tmp_path, [PAGES[0][1]]) == expected_records(PAGES[:1])
    with pytest.raises(PythonException):
        fetch(spark, tmp_path, [PAGES[1][1]])
