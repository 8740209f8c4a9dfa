"""Tests for batch job outputs, input validation and idempotency."""

import math
from pathlib import Path

import pytest
from duebook.operators import kpis
from duebook.operators.accounts import build_wide_table
from duebook.plans.datasets import Datasets
from duebook.plans.ledger_jobs import INGESTED_LEDGER, ingest_extracts, upsert_ledger
from duebook.plans.outputs import PREDICTIONS, WIDE_TABLE
from duebook.queries import jobs
from duebook.sources import schemas
from duebook.sources.extract_files import read_extract_files
from duebook.sources.inputs import DataFolder
from duebook.sources.stored_table import StoredTable
from tests.builders import column, make_dataframe, message
from tests.model_checks import pairwise_auc
from tests.odd_data import VALID_LINE


@pytest.fixture
def odd(spark, odd_dir) -> DataFolder:
    return DataFolder(spark, odd_dir)


def list_output_names(outputs, subdir: str) -> set[str]:
    return {path.name for path in Path(outputs.path, subdir).glob("*")}


def test_reingestion_preserves_ids_and_assigns_ids_only_to_new_lines(spark, outputs):
    def ingest(*file_names: str):
        # All three lines are synthetic; the second is deliberately malformed.
        line_texts = {1: VALID_LINE, 2: "broken", 3: VALID_LINE.removesuffix("15")}
        lines = [
            {"file_name": name, "line_no": n, "line_text": line_texts[n]}
            for name in file_names
            for n in line_texts
        ]
        ledger_df = ingest_extracts(
            make_dataframe(spark, lines, schemas.EXTRACT_LINES), outputs
        )
        return sorted(
            ledger_df.select("id_cxc", "file_name", "line_no", "day").collect()
        )

    initial_rows = [(1, "b.csv", 1, 15), (2, "b.csv", 3, None)]
    assert ingest("b.csv") == ingest("b.csv") == initial_rows
    assert ingest("a.csv", "b.csv") == [
        *initial_rows,
        (3, "a.csv", 1, 15),
        (4, "a.csv", 3, None),
    ]
    rejected_df = StoredTable(spark, outputs.quarantine_path(INGESTED_LEDGER)).read()
    assert sorted(rejected_df.collect()) == [
        (name, 2, "broken", "FIELD_COUNT", None) for name in ("a.csv", "b.csv")
    ]
    assert list(
        Path(outputs.table_path(INGESTED_LEDGER)).glob(
            "*/year=2024/month=4/day=15/*.parquet"
        )
    )


def test_ingestion_loads_files_with_same_name_and_quarantines_changed_lines(
    spark, outputs, tmp_path
):
    def ingest(day: str, line: str) -> list[int]:
        (extract_dir := tmp_path / "extracts" / day).mkdir(parents=True, exist_ok=True)
        (extract_dir / "extract.csv").write_text(f"{line}\n")
        return column(
            ingest_extracts(read_extract_files(spark, str(extract_dir)), outputs), "day"
        )

    next_day_line = f"{VALID_LINE.removesuffix('15')}16"
    assert ingest("d15", VALID_LINE) == [15]
    assert ingest("d16", next_day_line) == ingest("d15", next_day_line) == [15, 16]
    tables = [
        StoredTable(spark, get_path(INGESTED_LEDGER))
        for get_path in (outputs.table_path, outputs.quarantine_path)
    ]
    (changed_row,) = tables[1].read().collect()
    assert changed_row.file_name.endswith("d15/extract.csv") and changed_row[1:] == (
        1,
        next_day_line,
        "CHANGED",
        None,
    )

    versions = [table.version for table in tables]
    ingest_extracts(read_extract_files(spark, str(tmp_path / "extracts")), outputs)
    assert [table.version for table in tables] == versions


def test_monthly_rescore_meets_minimum_auc(spark, small_dir):
    rescored_pdf = jobs.monthly_rescore_job(spark, small_dir).toPandas()
    assert rescored_pdf.id_cxc.is_unique
    assert pairwise_auc(rescored_pdf.pagado_total, rescored_pdf.prob_pago) >= 0.7


def test_datasets_resolve_by_name(odd):
    datasets = Datasets(odd.ledger(), odd.scores())
    with pytest.raises(
        KeyError, match="calidad_datos, dataset_powerbi, .*, sabana_cxc"
    ):
        datasets.get("sabana")
    result_df = datasets.sql(
        "SELECT id_cxc FROM sabana_cxc JOIN ar_ledger USING (id_cxc) WHERE id_cxc = :id",
        {"id": 7},
    )
    assert result_df.collect() == [(7,)]
