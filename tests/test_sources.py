"""Tests for readers, CSV exports, stored tables and the shared checkpoint folder."""

from types import SimpleNamespace

import pytest

from duebook.errors import MissingInputError, SchemaError, ValidationError
from duebook.operators.accounts import build_wide_table
from duebook.session import create_small_dataframe
from duebook.sources import schemas, stored_table
from duebook.sources.commit_log import CommitLog
from duebook.sources.csv_files import read_csv, read_csv_export, write_csv
from duebook.sources.extract_files import read_extract_files
from duebook.sources.inputs import FORMATS, read_table
from duebook.sources.scratch import get_checkpoint_folder
from duebook.sources.stored_table import StoredTable
from tests.builders import abort_export, make_dataframe, read_export, make_receivable
from tests.comparison import assert_same_table
from tests.odd_data import EDGE_CASE_TEXTS


@pytest.mark.parametrize("file_format", FORMATS)
def test_ledger_round_trips_in_every_format(spark, tmp_path, file_format):
    ledger_df = make_dataframe(
        spark, [make_receivable(1), make_receivable(2, None, num_cta=10**18 - 1)]
    )
    path = str(tmp_path / "a ledger")
    with pytest.raises(MissingInputError, match="a ledger"):
        read_table(spark, path, schemas.LEDGER, file_format)
    if file_format == "csv":
        write_csv(ledger_df, path)
    elif file_format == "stored":
        StoredTable(spark, path).replace(ledger_df)
    else:
        ledger_df.selectExpr(
            "'ignored' AS extra", *reversed(ledger_df.columns)
        ).write.save(path, format=file_format)
    assert_same_table(read_table(spark, path, schemas.LEDGER, file_format), ledger_df)


def test_schema_error_lists_missing_columns(spark, tmp_path):
    make_dataframe(spark, [make_receivable(1)]).drop("num_cta", "day").write.parquet(
        str(tmp_path / "ledger")
    )
    with pytest.raises(SchemaError, match="num_cta, day"):
        read_table(spark, str(tmp_path / "ledger"), schemas.LEDGER)


def test_csv_export_preserves_values_for_external_readers(spark, tmp_path):
    rows = [
        make_receivable(i, "12345678901.20", descri_cod_trn=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_csv(make_dataframe(spark, rows).repartition(3), str(tmp_path))
    exported_rows = sorted(
        read_export(str(tmp_path)), key=lambda row: int(row["id_cxc"])
    )
    assert list(exported_rows[0]) == schemas.LEDGER.names
    assert [row["descri_cod_trn"] for row in exported_rows] == EDGE_CASE_TEXTS
    assert {row["vlr_original"] for row in exported_rows} == {"12345678901.20"}


def test_extreme_dates_round_trip_through_storage_and_export(spark, tmp_path):
    dates = [10101, 9990228, 15821010, 18991231, 99991231]
    wide_df = build_wide_table(
        make_dataframe(
            spark,
            [
                make_receivable(date, 100, 50, f_creacion=date, f_ultimo_pago=date)
                for date in dates
            ],
        )
    )
    table = StoredTable(spark, f"{tmp_path}/table")
    table.replace(wide_df)
    write_csv(table.read(), f"{tmp_path}/export")
    assert_same_table(
        read_csv(spark, f"{tmp_path}/export", schemas.WIDE_TABLE), wide_df
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    write_csv(
        make_dataframe(spark, [make_receivable(1), make_receivable(2)]).repartition(2),
        str(tmp_path),
    )
    write_csv(make_dataframe(spark, [make_receivable(3)]), str(tmp_path))
    assert [
        row.id_cxc for row in read_csv(spark, str(tmp_path), schemas.LEDGER).collect()
    ] == [3]


def test_incomplete_export_raises_missing_input_error(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(MissingInputError):
        read_csv(spark, str(tmp_path), schemas.SCORES)


@pytest.mark.parametrize("read", [read_csv, read_csv_export])
def test_aborted_export_raises_missing_input_error(spark, tmp_path, read):
    write_csv(make_dataframe(spark, [make_receivable(1)]), str(tmp_path))
    abort_export(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        read(spark, str(tmp_path), schemas.LEDGER)


@pytest.mark.parametrize(
    "text", ["prob_pago,id_cxc\n1,1\n", "id_cxc,prob_pago\n1,likely\n"]
)
def test_csv_with_schema_mismatch_is_rejected(spark, tmp_path, text):
    (tmp_path / "scores.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schemas.SCORES).collect()


def test_extract_lines_are_numbered_across_splits(
    spark, tmp_path, settings, as_if_large
):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    files = {
        "a.csv": [f"line {i}\r" if i % 7 else "" for i in range(400)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    assert sorted(read_extract_files(spark, str(tmp_path)).collect()) == expected


def make_key_value_df(spark, values: dict):
    return create_small_dataframe(spark, list(values.items()), "key bigint, value int")


@pytest.mark.parametrize(
    "rewrite_share", [0, 1000], ids=["into the base", "into one update"]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(stored_table, "MAX_UPDATE_FOLDERS", 2)
    monkeypatch.setattr(stored_table, "REWRITE_SHARE", rewrite_share)
    table, expected = StoredTable(spark, str(tmp_path)), {}
    for batch in (
        {1: 1, 2: 1, None: 1, 9: 0},
        {1: 2, 3: 2},
        {2: 0, None: 3},
        {1: 0},
        {2: 5, None: 0},
        {4: 6},
    ):
        table.upsert(make_key_value_df(spark, batch), "key", delete_if="value = 0")
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_table(table.read(), make_key_value_df(spark, expected))
        assert len(CommitLog(spark, table.path).latest()["updates"]) <= 2


def test_sparse_key_lookup_reads_only_matching_clusters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "ROWS_PER_CLUSTER", 100)
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        spark.range(3000).selectExpr("nullif(id, 5) AS key", "1 AS value"), key="key"
    )
    table.upsert(make_key_value_df(spark, {2999: 2}), "key")
    matched_df = table.lookup(
        make_key_value_df(spark, {0: 0, 2999: 0, None: 0, -1: 0}).select("key")
    )
    assert_same_table(matched_df, make_key_value_df(spark, {0: 1, 2999: 2, None: 1}))
    assert len(matched_df.inputFiles()) <= 5 and len(table.read().inputFiles()) == 31
    assert table.lookup(spark.range(0).toDF("key")).isEmpty()


def test_read_avoids_shuffle_after_upsert_too_large_to_broadcast(
    spark, tmp_path, as_if_large
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1000).selectExpr("id AS key", "1 AS value"))
    table.upsert(spark.range(990, 1010).selectExpr("id AS key", "2 AS value"), "key")
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert dict(table.read().groupBy("value").count().collect()) == {1: 990, 2: 20}


def test_appends_are_compacted_and_empty_append_is_noop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_UPDATE_FOLDERS", 2)
    table = StoredTable(spark, str(tmp_path))
    for key in range(5):
        table.append(make_key_value_df(spark, {key: key % 2}), partition_by=["value"])
    table.append(make_key_value_df(spark, {9: 9}).limit(0), partition_by=["value"])
    assert (
        table.version == 5 and len(CommitLog(spark, table.path).latest()["base"]) == 2
    )
    assert_same_table(
        table.read(), make_key_value_df(spark, {key: key % 2 for key in range(5)})
    )


def test_commit_log_finds_latest_version(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(20):
        assert log.version == version
        log.commit({}, after=log.latest())


def test_failed_write_or_validation_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, {1: 1}))

    def fail_validation(df):
        raise ValidationError(f"{df.count()} rows")

    with pytest.raises(ValidationError, match="2 rows"):
        table.replace(make_key_value_df(spark, {2: 2, 3: 3}), check=fail_validation)
    failing_df = spark.range(100).selectExpr(
        "id AS key", "if(id = 99, raise_error('power cut'), 7) AS value"
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(failing_df, "key")
    assert table.read().collect() == [(1, 1)]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, {1: 1}))
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, {2: 2}))
    assert (snapshot_df.collect(), table.read().collect()) == ([(1, 1)], [(2, 2)])
    assert spark.read.parquet(*table.unused_folders()).collect() == [(1, 1)]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.commit({"writer": "first"}, after=None)
    with pytest.raises(FileExistsError):
        log.commit({"writer": "second"}, after=None)
    assert log.latest() == {"writer": "first", "version": 1}


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
