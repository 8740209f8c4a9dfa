"""Tests for ARC and WARC parsing and conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from duebook.llm.arc import read_arc
from duebook.llm.arc_to_warc import convert_archives
from duebook.llm.archive_files import CorruptArchiveError
from duebook.llm.warc import format_record, parse_records, read_warc

# This payload mimics record headers, so parsers must use its declared length to find the record boundary.
PAGE = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 1.2.3.4 19960923142103 text/html 5\n\xff"
    + b"x" * 40
)


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc",
        f"{version} 0 Crawler\nfield names\n".encode(),
        version,
        kind="text/plain",
    )


def build_warc_response(payload: bytes, capture_id: int | None = None) -> bytes:
    capture_header = "" if capture_id is None else f"x-capture-id: {capture_id}\r\n"
    return f"HTTP/1.0 200 OK\r\n{capture_header}\r\n".encode() + payload


@pytest.mark.parametrize("version", [1, 2])
def test_parses_arc_headers_for_each_version(version):
    page = make_arc_record(
        "http://a.example/two words",
        build_warc_response(PAGE),
        version,
        "199611041421",
        "text/html; charset=x",
    )
    first, second = read_arc(io.BytesIO(make_arc_header(version) + b"\n" + page))
    assert (
        first.describes_file
        and second.payload == PAGE
        and second.timestamp == "1996-11-04T14:21:00Z"
    )
    assert second.fields["url"] == "http://a.example/two words"
    assert second.fields["content_type"] == "text/html; charset=x"
    assert second.fields.get("offset") == {1: None, 2: "209"}[version]


@pytest.mark.parametrize(
    "content",
    [
        make_arc_record("http://a.example/", b"no description"),
        make_arc_header(3),
        make_arc_header(1) + make_arc_record("http://a.example/", PAGE)[:-9],
        make_arc_header(1)
        + b"http://a.example/ 192.0.2.1 19961104142103 text/html -5\n",
        make_arc_header(2)
        + make_arc_record("http://a.example/", b"fields of version 1"),
        make_arc_header(1)
        + make_arc_record("http://a.example/", b"", date="19961304142103"),
    ],
)
def test_rejects_corrupt_arc(content):
    with pytest.raises(CorruptArchiveError):
        [record.timestamp for record in read_arc(io.BytesIO(content))]


def test_modified_block_fails_digest_check():
    serialized = format_record({"WARC-Type": "resource"}, PAGE)
    assert [block for _, block in parse_records(io.BytesIO(serialized * 2))] == [
        PAGE,
        PAGE,
    ]
    with pytest.raises(CorruptArchiveError, match="digest"):
        list(parse_records(io.BytesIO(serialized.replace(b"xx", b"xy"))))


def test_conversion_round_trip_with_revisits(spark, tmp_path):
    (nested_dir := tmp_path / "old crawl" / "deeper").mkdir(parents=True)
    short_payload = PAGE[:99]
    long_payload = bytes(range(256)) * 20_000
    plain_records = [
        make_arc_record(f"http://a.example/{i}", build_warc_response(PAGE, i))
        for i in range(300, 0, -1)
    ]
    plain_records += [
        make_arc_record("http://a.example/short", build_warc_response(short_payload))
    ] * 2 + [make_arc_record("dns:a.example", PAGE, kind="text/dns")]
    gzip_records = [
        make_arc_header(2),
        make_arc_record("http://b.example/é é", build_warc_response(PAGE, -4), 2),
    ]
    gzip_records += [
        make_arc_record("http://b.example/empty", build_warc_response(b""), 2)
    ]
    gzip_records += [
        make_arc_record(
            f"http://b.example/{year}",
            build_warc_response(long_payload),
            2,
            f"{year}0101",
        )
        for year in (2001, 1999)
    ]
    (nested_dir.parent / "same.arc").write_bytes(
        make_arc_header(1) + b"".join(plain_records)
    )
    (nested_dir / "same.arc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))

    report = convert_archives(
        spark, str(nested_dir.parent), str(tmp_path / "new")
    ).collect()
    assert sorted((row.n_records, row.n_revisits) for row in report) == [
        (5, 1),
        (304, 300),
    ]
    records = read_warc(spark, str(tmp_path / "new")).collect()
    by_record_id = {row.headers["WARC-Record-ID"]: row for row in records}
    assert len(by_record_id) == 309
    payload_records = [
        row for row in records if row.headers["WARC-Type"] in ("response", "resource")
    ]
    assert sorted(
        (row.headers["WARC-Target-URI"], row.headers["WARC-Type"], bytes(row.payload))
        for row in payload_records
    ) == [
        ("dns:a.example", "resource", PAGE),
        *[("http://a.example/short", "response", short_payload)] * 2,
        ("http://b.example/%C3%A9%20%C3%A9", "response", PAGE),
        ("http://b.example/1999", "response", long_payload),
        ("http://b.example/empty", "response", b""),
    ]
    for revisit in (row for row in records if row.headers["WARC-Type"] == "revisit"):
        original = by_record_id[revisit.headers["WARC-Refers-To"]]
        assert (
            revisit.headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(original.payload).hexdigest()}"
        )
        assert (
            revisit.headers["WARC-Refers-To-Date"] == original.headers["WARC-Date"]
            and not revisit.payload
        )

    rerun_report = convert_archives(
        spark, str(nested_dir.parent), str(tmp_path / "again")
    ).collect()
    assert {Path(row.warc_path).read_bytes() for row in rerun_report} == {
        Path(row.warc_path).read_bytes() for row in report
    }
    with pytest.raises(FileExistsError):
        convert_archives(spark, str(nested_dir.parent), str(tmp_path / "new"))


def test_conversion_accepts_empty_folder_and_rejects_truncated_file(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "new")).count() == 0
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
    (tmp_path / "cut.arc.gz").write_bytes(
        gzip.compress(make_arc_header(1) + make_arc_record("http://a.example/", PAGE))[
            :-30
        ]
    )
    with pytest.raises(PythonException, match="cut.arc.gz"):
        convert_archives(spark, str(tmp_path), str(tmp_path / "other"))


def test_parses_case_insensitive_header_names_and_folded_values():
    content = b"WARC/1.0\r\nwarc-target-uri: a:b\r\nX-NOTE: one\r\n\t two\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    headers = {"WARC-Target-URI": "a:b", "X-Note": "one two", "Content-Length": "2"}
    assert list(parse_records(io.BytesIO(content * 2))) == [(headers, b"ok")] * 2


def test_rejects_unterminated_headers_without_reading_entire_file():
    stream = io.BytesIO(b"WARC/1.1\r\n" + b"x" * 2**23)
    with pytest.raises(CorruptArchiveError, match="headers"):
        list(parse_records(stream))
    assert stream.tell() < 2**21
