"""Builders for small test datasets. All account numbers, names and amounts are synthetic."""

import csv
import datetime
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.operators.receivables import enrich_receivables
from duebook.sources import schemas
from duebook.sources.csv_files import write_csv

TABLE_SCHEMAS = {
    "ar_ledger": schemas.LEDGER,
    "ar_feed": schemas.FEED,
    "ar_extract_lines": schemas.EXTRACT_LINES,
    "ar_prior_scores": schemas.SCORES,
    "ar_trial_scores": schemas.TRIAL_SCORES,
}
FIRST_SENT_AT = datetime.datetime(2024, 3, 16, 2, 30, tzinfo=datetime.UTC)
BALANCED = object()


def make_receivable(
    id_cxc, billed=100, paid=0, outstanding=BALANCED, cutoff=(2024, 3, 1), **overrides
) -> dict:
    """Build a ledger row with valid defaults and optional column overrides."""
    billed = _to_decimal(billed)
    paid = _to_decimal(paid)
    if outstanding is BALANCED:
        outstanding = None if None in (billed, paid) else billed - paid
    return {
        "id_cxc": id_cxc,
        "cod_apli_prod": "L",
        "descri_cod_apli_prod": "LIBRETA",
        "num_cta": 1,
        "cod_trn": 10,
        "descri_cod_trn": "FEE",
        "vlr_original": billed,
        "vlr_pagado": paid,
        "vlr_pendiente_pago": _to_decimal(outstanding),
        "f_creacion": 20240101,
        "f_ultimo_pago": 20240201,
        **dict(zip(schemas.SNAPSHOT_COLUMNS, cutoff)),
        **overrides,
    }


def message(
    feed_seq, id_cxc, *amounts, cutoff=(2024, 3, 15), sent_at=None, **overrides
) -> dict:
    """Build a feed message. Defaults to a later cutoff than `make_receivable` and a send time ordered by `feed_seq`."""
    sent_at = sent_at or FIRST_SENT_AT + datetime.timedelta(hours=feed_seq)
    return {
        "feed_seq": feed_seq,
        "sent_at": sent_at,
        **make_receivable(id_cxc, *amounts, cutoff=cutoff, **overrides),
    }


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = schemas.LEDGER
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_enriched_receivables(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return enrich_receivables(make_dataframe(spark, rows))


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def column(df: DataFrame, name: str, order_by: str = "id_cxc") -> list:
    """Collect the values of column `name`, sorted by column `order_by`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def read_export(path: str) -> list[dict[str, str]]:
    """Read the rows of a CSV export in file order, asserting that each file has a UTF-8 BOM for spreadsheets."""
    rows = []
    files = sorted(Path(path).glob("*.csv"))
    assert files, f"no CSV in {path}"
    for file in files:
        assert file.read_bytes().startswith(b"\xef\xbb\xbf")
        with file.open(encoding="utf-8-sig", newline="") as lines:
            rows += csv.DictReader(lines)
    return rows


def abort_export(spark: SparkSession, path: str) -> None:
    """Simulate a write failure partway through overwriting an export."""
    with pytest.raises(Exception, match="power cut"):
        write_csv(
            spark.range(0, 100, 1, 1).selectExpr(
                "if(id = 99, raise_error('power cut'), id) AS id"
            ),
            path,
        )


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))
