"""Convert a collection of ARC files to WARC, deduplicating payloads.

The files are streamed twice. The first pass computes a digest per record, which Spark uses to find the first capture of
each payload. The second pass rewrites each file using its list of revisits. Payloads are never shuffled.
"""

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, isnull, struct

from duebook.llm.arc import ArcRecord, read_arc
from duebook.llm.archive_files import (
    list_archives,
    map_files,
    open_archive,
    write_archive,
)
from duebook.llm.frames import skew_join_summary, materialize
from duebook.llm.warc import HTTP_RESPONSE_CONTENT_TYPE, format_record, labelled_digest
from duebook.sources.files import HadoopPath

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
CAPTURES_SCHEMA = "path string, number long, digest string, capture_id long, date string, record_id string, url string"
CONVERSION_RESULT_SCHEMA = (
    "arc_path string, warc_path string, n_records long, n_revisits long"
)


@dataclass(frozen=True)
class ConversionConfig:
    """Conversion settings. Payloads of at least `min_revisit_bytes` are stored only with their first capture.

    The first capture has the lowest ID in the `id_header` HTTP header, if the crawler wrote one, and otherwise the
    earliest date. The ID is copied to the `WARC-Capture-ID` header.
    """

    min_revisit_bytes: int = 100
    id_header: str = "X-Capture-Id"
    compression_level: int = 1

    def capture_id(self, record: ArcRecord) -> int | None:
        match = re.search(
            rb"(?im)^%b:[ \t]*(-?\d{1,19})\r?$" % re.escape(self.id_header.encode()),
            record.http_header,
        )
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    conversion: ConversionConfig = ConversionConfig(),
) -> DataFrame:
    """Write one WARC file for each ARC file under `arc_folder`, and return one summary row per file.

    A `filedesc` record becomes a `warcinfo` record, an HTTP response a `response` or `revisit`, and anything else a
    `resource`. All records are converted, including empty and duplicate ones, and reruns are byte-identical. A corrupt
    file fails the job with an error naming it. `warc_folder` must not already exist, so nothing is overwritten.
    """
    files_df = list_archives(spark, arc_folder, "arc")
    output_dir = HadoopPath(spark, warc_folder)
    if output_dir.exists():
        raise FileExistsError(warc_folder)
    output_dir.create_folder()
    captures_df = materialize(
        map_files(
            files_df, partial(_list_captures, conversion=conversion), CAPTURES_SCHEMA
        )
    )
    sort_key = struct(
        isnull("capture_id").alias("unnumbered"),
        "capture_id",
        "date",
        "record_id",
        "url",
    )
    digest_summary_df = captures_df.groupBy("digest").agg(
        count("*").alias("n_rows"), F.min(sort_key).alias("first")
    )
    revisits_df = (
        skew_join_summary(
            captures_df, materialize(digest_summary_df.filter("n_rows > 1")), "digest"
        )
        .filter("record_id != first.record_id")
        .groupBy("path")
        .agg(collect_list(struct("number", "first")).alias("revisits"))
    )
    # Each row is tiny but represents a whole file, so stop Spark from coalescing partitions by size.
    work_items_df = files_df.join(revisits_df, "path", "left").repartition(
        max(files_df.count(), 1), "path"
    )
    return materialize(
        map_files(
            work_items_df,
            partial(_convert_file, warc_folder=warc_folder, conversion=conversion),
            CONVERSION_RESULT_SCHEMA,
        )
    )


def _list_captures(file: dict, conversion: ConversionConfig) -> Iterator[tuple]:
    with open_archive(file["path"]) as stream:
        for record_index, record in enumerate(read_arc(stream)):
            if (
                record.http_header
                and len(record.payload) >= conversion.min_revisit_bytes
            ):
                sort_key = (
                    conversion.capture_id(record),
                    record.timestamp,
                    _make_record_id(file["path"], record_index),
                )
                yield file["path"], record_index, labelled_digest(
                    record.payload
                ), *sort_key, _quote_url(record)


def _convert_file(
    file: dict, warc_folder: str, conversion: ConversionConfig
) -> Iterator[tuple]:
    path, type_counts = file["path"], Counter()
    first_captures = {
        revisit["number"]: revisit["first"] for revisit in file["revisits"] or ()
    }
    stem = re.sub(r"\.arc(\.gz)?$", "", path.rpartition("/")[2])
    # Append a hash of the path because files in different subdirectories may have the same name.
    file_name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:12]}.warc.gz"

    def convert_records(records: Iterator[ArcRecord]) -> Iterator[bytes]:
        for record_index, record in enumerate(records):
            headers, block = _build_warc_record(
                record, file_name, first_captures.get(record_index)
            )
            type_counts[headers["WARC-Type"]] += 1
            id_headers = {
                "WARC-Record-ID": _make_record_id(path, record_index),
                "WARC-Date": record.timestamp,
            }
            yield format_record(
                {
                    **headers,
                    **id_headers,
                    "WARC-Capture-ID": conversion.capture_id(record),
                },
                block,
            )

    with open_archive(path) as stream:
        write_archive(
            f"{warc_folder}/{file_name}",
            convert_records(read_arc(stream)),
            conversion.compression_level,
        )
    yield path, f"{warc_folder}/{file_name}", type_counts.total(), type_counts[
        "revisit"
    ]


def _build_warc_record(
    record: ArcRecord, file_name: str, first_capture: dict | None
) -> tuple[dict[str, object], bytes]:
    """Return the WARC headers and block for an ARC record. For a revisit, `first_capture` is the original capture."""
    if record.describes_file:
        warcinfo = f"format: WARC File Format 1.1\r\nconverted-from: {_quote_url(record)}\r\narc-version: {record.version}\r\n"
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return headers, warcinfo.encode()
    headers = {
        "WARC-Type": "response" if record.http_header else "resource",
        "WARC-Target-URI": _quote_url(record),
        "WARC-IP-Address": (
            None if record.fields["ip"] in ("-", "0.0.0.0") else record.fields["ip"]
        ),
        "WARC-Payload-Digest": labelled_digest(record.payload),
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if record.http_header
            else record.fields["content_type"]
        ),
    }
    if first_capture is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": first_capture["record_id"],
            "WARC-Refers-To-Target-URI": first_capture["url"],
            "WARC-Refers-To-Date": first_capture["date"],
            "WARC-Refers-To-Capture-ID": first_capture["capture_id"],
            "WARC-Payload-Length": len(record.payload),
            "WARC-Truncated": "length",
        },
        record.http_header,
    )


def _make_record_id(arc_path: str, record_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{arc_path}#{record_index}').urn}>"


def _quote_url(record: ArcRecord) -> str:
    return quote(record.fields["url"], URL_SAFE_CHARS)
