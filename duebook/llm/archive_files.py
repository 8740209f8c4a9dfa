"""Stream web archives to and from shared storage within a Spark task, one record at a time."""

import gzip
import io
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from duebook.llm.tasks import CHUNK_BYTES, map_batches

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 31
MAX_LINE_BYTES = 2**20
READ_CHUNK_BYTES = 2**24
ROW_OVERHEAD_BYTES = 512


class CorruptArchiveError(ValueError):
    """An archive is malformed or truncated."""


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List the `path` of each uncompressed or gzipped archive under `folder` without opening any files."""
    pattern = f"*.{{{extension},{extension}.gz}}"
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def map_files(
    files_df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows of `files_df`, emitting the output incrementally in small batches."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row for batch in batches for file in batch.to_pylist() for row in func(file)
        ):
            rows.append(row)
            buffered_bytes += ROW_OVERHEAD_BYTES + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= 8 * CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return map_batches(files_df, process_batches, schema)


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a decompressed stream. Corruption errors during reading are re-raised with the file's URI."""
    fs, path = _resolve_uri(uri)
    with fs.open_input_stream(path, compression=None) as file:
        raw = io.BufferedReader(file, 2**20)
        try:
            yield (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if raw.peek(2).startswith(GZIP_MAGIC)
                else raw
            )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def read_exact(stream: BinaryIO, length: str) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length header cannot trigger a huge allocation."""
    if not (length.isascii() and length.isdigit()):
        raise CorruptArchiveError(f"{length[:40]!r} is not a length")
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record ends {remaining} bytes before its declared length"
        )
    return b"".join(chunks)


def write_archive(
    uri: str, records: Iterable[bytes], compression_level: int = 1
) -> None:
    """Write each record as its own gzip member. The file is written atomically, so task retries are safe."""
    fs, path = _resolve_uri(uri)
    folder, file_name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for record in records:
            file.write(zlib.compress(record, compression_level, GZIP_WBITS))
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(uri, safe=":/@") if ":/" in uri else os.path.abspath(uri)
    )
