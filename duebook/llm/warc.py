"""Parse and serialize WARC records (ISO 28500), and read a directory of WARC files into a DataFrame."""

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.archive_files import (
    MAX_LINE_BYTES,
    CorruptArchiveError,
    list_archives,
    map_files,
    open_archive,
    read_exact,
)

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
HEADER_FOLD_PATTERN = re.compile(rb"\r?\n[ \t]+")
RECORDS_SCHEMA = (
    "path string, headers map<string, string>, http_header binary, payload binary"
)

# Header names are case-insensitive. These words are uppercase in the standard's canonical spelling.
ACRONYMS = {"WARC", "ID", "IP", "URI"}


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the WARC files under `input_dir`, one row per record: `path`, WARC `headers`, `http_header` and `payload`.

    Header names are normalized to their canonical case, multi-line values are unfolded, and duplicate headers keep the
    last value. Tasks stream the files, so any file size is supported. A truncated block or a SHA-256 digest mismatch
    fails the job with an error that names the file.
    """

    def read_records(file: dict) -> Iterator[tuple]:
        with open_archive(file["path"]) as stream:
            for headers, block in parse_records(stream):
                is_http = headers.get("Content-Type", "").startswith("application/http")
                payload_offset = http_header_length(block) if is_http else 0
                yield file["path"], headers, block[:payload_offset], block[
                    payload_offset:
                ]

    return map_files(
        list_archives(spark, input_dir, "warc"), read_records, RECORDS_SCHEMA
    )


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Headers whose value is None are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join((f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"))


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:40]!r}")
        headers = _read_headers(stream)
        block = read_exact(stream, headers.get("Content-Length", ""))
        digest = headers.get("WARC-Block-Digest", "")
        if re.fullmatch("sha256:[0-9a-f]{64}", digest) and digest != labelled_digest(
            block
        ):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} does not match its digest"
            )
        yield headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line. Their size is capped so a corrupt file is never fully buffered."""
    buffer = bytearray()
    while (line := stream.readline(MAX_LINE_BYTES)).strip():
        buffer += line
        if len(buffer) >= MAX_LINE_BYTES:
            raise CorruptArchiveError(
                f"the headers of a record reach {MAX_LINE_BYTES} bytes"
            )
    unfolded = HEADER_FOLD_PATTERN.sub(b" ", buffer).splitlines()
    fields = (line.decode(errors="replace").partition(":") for line in unfolded)
    return {_normalize_header_name(name): value.strip() for name, _, value in fields}


@lru_cache
def _normalize_header_name(name: str) -> str:
    return "-".join(
        word if word in ACRONYMS else word.capitalize()
        for word in name.strip().upper().split("-")
    )


def labelled_digest(content: bytes | memoryview) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def http_header_length(block: bytes) -> int:
    """Return the payload offset: just past the first blank line of an HTTP response, or 0 for any other block."""
    if not block.startswith(b"HTTP/"):
        return 0
    return match.end() if (match := BLANK_LINE_PATTERN.search(block)) else len(block)
