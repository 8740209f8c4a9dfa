"""Jobs that ingest raw daily extracts and upsert new receivable versions into a stored ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.operators.extracts import (
    get_accepted_lines,
    get_changed_lines,
    parse_lines,
    get_rejected_lines,
)
from duebook.operators.ordering import with_row_number
from duebook.operators.versions import (
    VERSION_COLUMNS,
    as_initial_versions,
    get_latest_versions,
    get_superseding_versions,
    with_cutoff,
)
from duebook.plans.outputs import Outputs
from duebook.session import run_concurrently
from duebook.sources import schemas
from duebook.sources.stored_table import StoredTable

INGESTED_LEDGER = "ingested_ledger"
CURRENT_LEDGER = "current_ledger"
LINE_KEY_COLUMNS = ["file_name", "line_no"]


def ingest_extracts(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Append extract lines to a ledger partitioned by snapshot, quarantine invalid lines, and return the ledger.

    New lines get sequential IDs after the current maximum, ordered by file name and line number. Previously loaded
    lines are skipped, so reloading the same files changes no IDs and creates no duplicates. If a line's content has
    changed, the existing row is kept and the line is quarantined as CHANGED.
    """
    ledger = StoredTable(outputs.spark, outputs.table_path(INGESTED_LEDGER))
    quarantine = StoredTable(outputs.spark, outputs.quarantine_path(INGESTED_LEDGER))
    parsed, file_names, max_id = (
        parse_lines(lines),
        lines.select("file_name").distinct(),
        0,
    )
    accepted, rejected = get_accepted_lines(parsed), get_rejected_lines(parsed)
    if ledger.exists():
        existing, max_id = (
            ledger.lookup(file_names),
            ledger.read().selectExpr("coalesce(max(id_cxc), 0)").first()[0],
        )
        accepted, rejected = accepted.join(
            existing, LINE_KEY_COLUMNS, "left_anti"
        ), rejected.union(get_changed_lines(parsed, existing))
    if quarantine.exists():
        rejected = rejected.join(
            quarantine.lookup(file_names), [*LINE_KEY_COLUMNS, "line_text"], "left_anti"
        )

    def append_accepted_lines() -> None:
        numbered = with_row_number(accepted, "id_cxc", LINE_KEY_COLUMNS).withColumn(
            "id_cxc", col("id_cxc") + max_id
        )
        ledger.append(
            numbered.selectExpr(*schemas.INGESTED_LEDGER.names),
            partition_by=schemas.SNAPSHOT_COLUMNS,
        )

    run_concurrently(
        outputs.spark, [append_accepted_lines, lambda: quarantine.append(rejected)]
    )
    return ledger.read()


def upsert_ledger(
    initial_ledger: DataFrame, feed: DataFrame, outputs: Outputs
) -> DataFrame:
    """Upsert the feed into the stored ledger and return it. A missing table is first created from `initial_ledger`."""
    table = StoredTable(outputs.spark, outputs.table_path(CURRENT_LEDGER))
    if not table.exists():
        table.replace(as_initial_versions(initial_ledger), key="id_cxc")
    merge_feed(table, feed)
    return table.read()


def merge_feed(table: StoredTable, feed: DataFrame) -> None:
    """Upsert the feed versions that are newer than those in the stored ledger."""
    if table.exists():
        updates = get_superseding_versions(
            with_cutoff(feed),
            with_cutoff(table.lookup(feed.select("id_cxc"))).select(*VERSION_COLUMNS),
        )
    else:
        updates = get_latest_versions(with_cutoff(feed))
    table.upsert(updates.selectExpr(*schemas.VERSIONED_LEDGER.names), key="id_cxc")
