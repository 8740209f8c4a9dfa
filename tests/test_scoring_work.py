"""Tests for the scoring stream's input scans and its detection of new receivables."""

import pytest
from duebook.session import create_small_dataframe
from duebook.sources import schemas, stored_table
from duebook.sources.inputs import DataFolder
from duebook.streaming import messages
from tests.builders import message, make_receivable, write_data_folder


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Create a data folder with ten feed messages, each delivered twice; the last five refer to new receivables."""
    ledger = [
        make_receivable(i, 100, 100 * (i % 3 > 0), num_cta=i % 7) for i in range(40)
    ]
    feed = [message(i, 35 + i, 100, 100, num_cta=i) for i in range(10)]
    return DataFolder(
        spark, write_data_folder(tmp_path, ar_ledger=ledger, ar_feed=feed * 2)
    )


@pytest.fixture
def even_keys(spark, tmp_path, monkeypatch) -> stored_table.StoredTable:
    monkeypatch.setattr(stored_table, "ROWS_PER_CLUSTER", 10)
    return stored_table.get_or_create_lookup_table(
        spark.range(0, 1280, 2).toDF("key"), "key", f"{tmp_path}/keys"
    )


def test_key_only_table_uses_few_files_and_prunes_them_on_lookup(spark, even_keys):
    assert len(even_keys.read().inputFiles()) == 4
    assert len(even_keys.unknown(spark.range(1).toDF("key"), "key").inputFiles()) == 1


@pytest.mark.parametrize("max_bytes, narrowed", [(10_000, True), (100, False)])
def test_unknown_key_lookup_handles_duplicates_and_nulls(
    spark, even_keys, monkeypatch, max_bytes, narrowed
):
    monkeypatch.setattr("duebook.operators.lookup.MAX_BROADCAST_BYTES", max_bytes)
    df = create_small_dataframe(
        spark,
        list(enumerate([0, 0, 1, 1, None, 1278, 1280, -2])),
        "place int, key bigint",
    )
    unmatched_df = even_keys.unknown(df, "key")
    assert sorted(row.place for row in unmatched_df.collect()) == [2, 3, 4, 6, 7]
    assert (
        "LeftSemi" in unmatched_df._jdf.queryExecution().optimizedPlan().toString()
    ) == narrowed
