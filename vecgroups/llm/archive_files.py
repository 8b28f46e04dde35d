"""Files that tasks write and read themselves, in a folder with any URI that PyArrow can open."""

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vecgroups.kernels.arrow import prefetch_batches
from vecgroups.llm.texts import READ_AHEAD_BYTES

GZIP_LEVEL = 3
MAX_OPEN_FILES = 16

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 2**22
_BATCH_ROWS = 256

Row = dict[str, Any]


class GzipMemberWriter:
    """Appends gzip members to the file ``name``; each can later be read without the others."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self.name = name
        self.size = 0
        self._stream = stream

    def append(self, data: bytes) -> Row:
        """Write one member and return its location: ``file``, ``offset`` and ``length``."""
        member = zlib.compress(data, GZIP_LEVEL, _GZIP_FORMAT)
        self._stream.write(member)
        self.size += len(member)
        return {
            "file": self.name,
            "offset": self.size - len(member),
            "length": len(member),
        }


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[GzipMemberWriter]:
    """A file that gets its name once it is complete. No other attempt of the task can take that name."""
    filesystem, root = FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    name = f"{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(
        f"{root}/{name}.open", compression=None, buffer_size=2**20
    ) as stream:
        yield GzipMemberWriter(name, stream)
    filesystem.move(f"{root}/{name}.open", f"{root}/{name}")


def gzip_member_reader(folder: str) -> Callable[[str, int, int], bytes]:
    """A function from a location to the member there. It reads only that range, and checks its checksum."""
    filesystem, root = FileSystem.from_uri(folder)
    opened = lru_cache(MAX_OPEN_FILES)(
        lambda file: filesystem.open_input_file(f"{root}/{file}")
    )
    return lambda file, offset, length: zlib.decompress(
        opened(file).read_at(length, offset), _GZIP_FORMAT
    )


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[Row]], Iterable[Row]], schema: str
) -> DataFrame:
    """Stream each partition through ``function``, for work that takes one read or write for each row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def arriving(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        for batch in prefetch_batches(batches, READ_AHEAD_BYTES):
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from batch[start : start + _BATCH_ROWS].to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for row in function(arriving(batches)):
            pending.append(row)
            size += sum(
                len(value) if isinstance(value, (str, bytes)) else 32
                for value in row.values()
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, size = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return rows.mapInArrow(run, schema)
