"""Tests that physical plans have the properties needed to scale on a large cluster."""

import re

import pytest

from duebook.operators.accounts import build_wide_table
from duebook.operators.lookup import semi_join_keys
from duebook.queries import exposure, ledger, modelling, portfolio, trials
from duebook.sources.inputs import DataFolder

ROW_LEVEL_QUERIES = [
    ledger.wide_table,
    ledger.quality_exceptions,
    ledger.latest_snapshot_debts,
    ledger.extract_rejects,
    modelling.model_features,
    modelling.target_encode_crossfit,
    modelling.assemble_features,
    exposure.scored_dataset,
    exposure.first_default_alerts,
]

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        *ROW_LEVEL_QUERIES,
        portfolio.amount_histogram,
        trials.roc_auc,
        trials.score_density,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, plan_of, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES)
def test_plans_have_no_single_partition_exchange(spark, small_dir, plan_of, query):
    assert "SinglePartition" not in plan_of(query(spark, small_dir))


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES)
@pytest.mark.parametrize("large", [False, True])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_dir, plan_of, settings, request, query, large
):
    if large:
        request.getfixturevalue("as_if_large")
    settings({"spark.sql.adaptive.enabled": False})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, small_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (ledger.snapshot_counts, {"year", "month", "day"}),
        (portfolio.top_outstanding, {"descri_cod_trn", "vlr_pendiente_pago"}),
        (portfolio.seasonality, {"f_creacion", "vlr_pendiente_pago"}),
        (modelling.stratified_folds, {"id_cxc", "vlr_pendiente_pago"}),
        (exposure.open_exposure, {"id_cxc", "vlr_pendiente_pago", "prob_pago"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan_of, query, columns):
    read_schemas = "".join(
        re.findall(r"ReadSchema: struct(<.*>)", plan_of(query(spark, small_dir)))
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_open_items_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "GreaterThan(vlr_pendiente_pago,0.00)" in plan_of(
        exposure.exposure_by_band(spark, small_dir)
    )


def test_large_table_lookup_pushes_down_key_range(
    spark, small_dir, plan_of, as_if_large
):
    matched_df = semi_join_keys(
        DataFolder(spark, small_dir).ledger(), spark.range(20, 23).toDF("id_cxc")
    )
    assert "GreaterThanOrEqual(id_cxc,20), LessThanOrEqual(id_cxc,22)" in plan_of(
        matched_df
    )


def test_stratified_folds_do_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(modelling.stratified_folds(spark, small_dir))


def test_ledger_is_shuffled_only_when_accounts_exceed_broadcast_threshold(
    spark, small_dir, plan_of, request
):
    plan = plan_of(ledger.wide_table(spark, small_dir), "simple")
    assert re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan) == [
        "HashAggregate"
    ]
    request.getfixturevalue("as_if_large")
    plan = plan_of(ledger.wide_table(spark, small_dir), "simple")
    assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan")) == (2, 1)
