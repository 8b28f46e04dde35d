"""A two-level index from URLs to the archive records that captured them.

Each capture is a CDXJ line, ``key timestamp {json}``. The key reverses the host's labels so that pages
from the same site sort together. The sorted lines are compressed in blocks, and a sparse index holds
each block's first key and location. That index is stored per partition, after the partition's blocks,
so no machine has to load all of it. A lookup binary-searches it and reads only the candidate blocks.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat_ws,
    from_json,
    inline,
    lit,
    split,
    struct,
    to_json,
)

from vecgroups.llm.archive_files import Row, map_rows, gzip_member_reader, new_file
from vecgroups.llm.texts import clean_text_column
from vecgroups.sources import filesystem

BLOCK_LINES = 1000
LOCATION_SCHEMA = "struct<file: string, offset: bigint, length: bigint>"

_PARTS_FILE = "parts.json"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_URL = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_IP_ADDRESS = re.compile(r"[\d.]+|\[.*\]")


def percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=_PRINTABLE)


def url_key(url: str) -> str:
    """The sort key of any string: ``https://www.Example.org/a?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``."""
    parts = _URL.fullmatch(percent_encode_url(url.strip()).lower())
    host = parts["host"].strip(".").removeprefix("www.")
    if not _IP_ADDRESS.fullmatch(host):
        host = ",".join(reversed(host.split(".")))
    port = (
        f":{parts['port']}"
        if parts["port"] and parts["port"] != _DEFAULT_PORTS.get(parts["scheme"])
        else ""
    )
    query = f"?{'&'.join(sorted(parts['query'].split('&')))}" if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def write_index(
    captures: DataFrame, folder: str, timestamp: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``captures`` by ``key``. All columns are stored and returned by lookups.

    Range partitioning uses the full line, so the captures of a hot URL spread across many blocks and tasks.
    """
    index_uri = filesystem.qualify_path(captures.sparkSession, folder)

    def write_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for first_row in rows:
            lines = map(itemgetter("line"), chain([first_row], rows))
            block_index = []
            with new_file(index_uri, ".cdxj.gz") as writer:
                while block := list(islice(lines, block_lines)):
                    location = writer.append(
                        "".join(f"{line}\n" for line in block).encode()
                    )
                    block_index.append(
                        {
                            "first": block[0][: block[0].index(" ") + 1],
                            "location": location,
                        }
                    )
                part = {
                    "first": block_index[0]["first"],
                    "location": writer.append(json.dumps(block_index).encode()),
                }
            yield part

    payload = captures.drop("key")
    line = concat_ws(" ", "key", lit(timestamp), to_json(struct(*payload.columns)))
    lines = (
        captures.select(line.alias("line"))
        .repartitionByRange("line")
        .sortWithinPartitions("line")
    )
    parts = map_rows(
        lines, write_partition, f"first string, location {LOCATION_SCHEMA}"
    ).collect()
    manifest = {
        "schema": payload.schema.toDDL(),
        "parts": [part.asDict(recursive=True) for part in parts],
    }
    filesystem.write_json(captures.sparkSession, f"{folder}/{_PARTS_FILE}", manifest)


def lookup_captures(
    queries: DataFrame, folder: str, url: str = "url", prefix: bool = False
) -> DataFrame:
    """Return the captures whose key equals a queried URL's key, or starts with it if ``prefix`` is set.

    Queried URLs are deduplicated by key, and a null URL is treated as an empty string.
    """
    index_uri = filesystem.qualify_path(queries.sparkSession, folder)
    manifest = filesystem.read_json(queries.sparkSession, f"{folder}/{_PARTS_FILE}")
    # Each line's key is terminated by a space, which sorts before any character a key can contain.
    low_suffix, high_suffix = ("", "\x7f") if prefix else (" ", "!")

    def find_locations(entries: Sequence[Row], key: str) -> Iterator[Row]:
        low, high = (
            bisect_left(entries, key + suffix, key=itemgetter("first"))
            for suffix in (low_suffix, high_suffix)
        )
        return (entry["location"] for entry in entries[max(low - 1, 0) : high])

    def find_blocks(rows: Iterator[Row]) -> Iterator[Row]:
        read_member = gzip_member_reader(index_uri)
        load_block_index = lru_cache(2)(
            lambda **location: json.loads(read_member(**location))
        )
        for row in rows:
            for part in find_locations(manifest["parts"], row["key"]):
                yield from (
                    {**row, "block": block}
                    for block in find_locations(load_block_index(**part), row["key"])
                )

    def find_lines(rows: Iterator[Row]) -> Iterator[Row]:
        read_member = gzip_member_reader(index_uri)
        load_block = lru_cache(1)(
            lambda **location: read_member(**location).decode().split("\n")[:-1]
        )
        for row in rows:
            lines = load_block(**row["block"])
            low, high = (
                bisect_left(lines, row["key"] + suffix)
                for suffix in (low_suffix, high_suffix)
            )
            yield from ({"line": line} for line in lines[low:high])

    keys = (
        queries.select(_url_keys(clean_text_column(url)).alias("key"))
        .distinct()
        .repartitionByRange("key")
    )
    blocks = map_rows(
        keys.sortWithinPartitions("key"),
        find_blocks,
        f"key string, block {LOCATION_SCHEMA}",
    )
    lines = map_rows(
        blocks.repartition("block").sortWithinPartitions("block"),
        find_lines,
        "line string",
    )
    key, _, payload = (split("line", " ", 3)[i] for i in range(3))
    return lines.select(
        key.alias("key"), inline(array(from_json(payload, manifest["schema"])))
    )


def _url_keys(urls: Column) -> Column:
    @arrow_udf("string")
    def url_keys(values: pa.Array) -> pa.Array:
        return pa.array(map(url_key, values.to_pylist()), pa.string())

    return url_keys(urls)
