"""Tests that approximate results stay within their error bounds of the exact results."""

import numpy as np
import pytest

from duebook.operators import evaluation
from duebook.queries import ledger, trials
from tests.builders import make_enriched_receivables
from tests.comparison import run_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_accounts_within_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row
        for row in ledger.approx_distinct_accounts(spark, data_dir).collect()
    }
    exact = run_duckdb(ledger.EXACT_DISTINCT_ACCOUNTS_SQL, data_dir).to_pylist()
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["dimension"], expected["category"]]
        assert estimate.n_cxc == expected["n_cxc"]
        assert estimate.n_accounts == pytest.approx(
            expected["n_accounts"], rel=0.05, abs=2 if expected["n_accounts"] else 0
        )


def assert_quartiles_within_rank_error(estimate, values: np.ndarray) -> None:
    assert estimate.n_values == len(values)
    if not len(values):
        assert estimate[2:] == (None,) * 5
        return
    assert (estimate.minimum, estimate.maximum) == pytest.approx(
        (values.min(), values.max()), rel=1e-15
    )
    for probability, quartile in zip(
        (0.25, 0.5, 0.75), (estimate.q25, estimate.q50, estimate.q75)
    ):
        assert quartile in values
        assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1


def assert_aucs_close(estimates, exact) -> None:
    assert len(estimates) == len(exact)
    for estimate, expected in zip(sorted(estimates), sorted(exact)):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], abs=0.002)


def test_approx_auc_within_tolerance(spark, data_dir):
    pooled_sql = trials.ROC_AUC_SQL.replace(
        "SELECT modelo, fold, score", "SELECT modelo, 0 AS fold, score"
    )
    exact = [
        tuple(row.values())
        for row in run_duckdb(pooled_sql, data_dir).drop_columns("fold").to_pylist()
    ]
    assert_aucs_close(trials.approx_roc_auc(spark, data_dir).collect(), exact)


def test_approx_auc_handles_clustered_scores_ties_and_class_imbalance(spark):
    scored_df = spark.range(60_000).selectExpr(
        "int(id % 50 = 0) AS label", "(rand(1) + 0.3 * label) / 1.3 AS raw"
    )
    stack_args = "'crowded', 0.7 + raw * 1e-9, 'tied', round(raw * 2) / 2, 'perfect', double(label)"
    variants_df = scored_df.selectExpr(
        "label", f"stack(3, {stack_args}) AS (modelo, score)"
    )
    exact = evaluation.roc_auc(variants_df, ["modelo"]).collect()
    assert_aucs_close(
        evaluation.approx_roc_auc(variants_df, ["modelo"]).collect(), exact
    )
