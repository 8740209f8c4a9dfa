"""Reader for ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import BinaryIO

from duebook.llm.archive_files import MAX_LINE_BYTES, CorruptArchiveError, read_exact
from duebook.llm.warc import http_header_length

# Record header fields by format version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
FILEDESC_PREFIX = b"filedesc:"
# Old crawlers left spaces in URLs and content types, so anchor on the IP address and date between those two fields.
IP_AND_DATE_PATTERN = re.compile(r"(.*) (\S+) (\d{8,17}) (.*)", re.ASCII)
# Pads truncated dates to full YYYYMMDDhhmmss length.
EARLIEST_DATE = "00010101000000"


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record: parsed header fields and a content `block` of the declared length."""

    version: int
    fields: dict[str, str]
    block: bytes

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith(FILEDESC_PREFIX.decode())

    @cached_property
    def http_header(self) -> bytes:
        """The HTTP status line, headers and terminating blank line; empty if the record is not an HTTP response."""
        return self.block[: http_header_length(self.block)]

    @property
    def payload(self) -> memoryview:
        return memoryview(self.block)[len(self.http_header) :]

    @property
    def timestamp(self) -> str:
        """The record date in ISO 8601, converted from ARC's YYYYMMDDhhmmss (UTC) format."""
        digits = self.fields["date"] + EARLIEST_DATE[len(self.fields["date"]) :]
        try:
            return (
                datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
            )
        except ValueError as error:
            raise CorruptArchiveError(f"{self.fields['date']} is not a date") from error


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all records from one or more concatenated ARC files. Each `filedesc` block sets the format version."""
    version = None
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        header = line.rstrip(b"\r\n").decode(errors="backslashreplace")
        block = read_exact(stream, header.rpartition(" ")[2])
        if line.startswith(FILEDESC_PREFIX):
            version = int(block[:1]) if block[:1].isdigit() else None
        if version not in HEADER_FIELDS:
            raise CorruptArchiveError(
                "no file description of version 1 or 2 comes first"
            )
        yield ArcRecord(
            version, _parse_header_fields(header, HEADER_FIELDS[version]), block
        )


def _parse_header_fields(header: str, field_names: tuple[str, ...]) -> dict[str, str]:
    leading, *trailing = header.rsplit(
        " ", len(field_names) - IP_AND_DATE_PATTERN.groups
    )
    if not (match := IP_AND_DATE_PATTERN.fullmatch(leading)):
        raise CorruptArchiveError(
            f"{header[:200]!r} does not have the fields {', '.join(field_names)}"
        )
    return dict(zip(field_names, [*match.groups(), *trailing], strict=True))
