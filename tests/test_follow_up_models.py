"""Tests for the models trained on later snapshots: score recalibration and partial recovery."""

import math
from decimal import Decimal

import numpy as np
import pytest

from duebook.queries.exposure import LATER_OUTCOMES_SQL, score_recalibration
from duebook.queries.modelling import OBSERVED_RECOVERY_SQL, partial_recovery_model
from tests.builders import message, make_receivable, write_data_folder
from tests.comparison import assert_same_table, run_duckdb


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_recalibration_maximises_row_level_likelihood(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (fit,) = score_recalibration(spark, data_dir).collect()
    outcomes_pdf = run_duckdb(LATER_OUTCOMES_SQL, data_dir).to_pandas()
    prior_probs = outcomes_pdf.probability.clip(0.0001, 0.9999)
    log_odds = np.log(prior_probs / (1 - prior_probs))
    residual = outcomes_pdf.settled - 1 / (
        1 + np.exp(-fit.intercept - fit.slope * log_odds)
    )
    assert fit.n_cxc == len(outcomes_pdf)
    assert (residual.sum(), residual @ log_odds) == pytest.approx((0, 0), abs=1e-8)
    assert fit.brier_before == pytest.approx(
        ((prior_probs - outcomes_pdf.settled) ** 2).mean()
    )
    assert fit.brier_after == pytest.approx((residual**2).mean())


@pytest.mark.parametrize(
    "outcomes",
    [
        pytest.param([], id="no rows"),
        pytest.param([("0.2", 1), ("0.7", 1)], id="one class"),
        pytest.param([("0.5", 0), ("0.5", 1)], id="one probability"),
        pytest.param([("0.2", 1), ("0.7", 0)], id="separated"),
        pytest.param([("0", 1), ("0.0001", 0), ("1", 1)], id="separated once clipped"),
    ],
)
def test_recalibration_returns_null_coefficients_without_unique_optimum(
    spark, tmp_path, outcomes
):
    data_dir = write_data_folder(
        tmp_path,
        ar_ledger=[make_receivable(i) for i in range(len(outcomes))],
        ar_prior_scores=[
            {"id_cxc": i, "prob_pago": Decimal(p)} for i, (p, _) in enumerate(outcomes)
        ],
        ar_feed=[
            message(i, i, 100, 100 * settled) for i, (_, settled) in enumerate(outcomes)
        ],
    )
    (fit,) = score_recalibration(spark, data_dir).collect()
    assert (fit.n_cxc, fit.intercept, fit.slope, fit.brier_after) == (
        len(outcomes),
        None,
        None,
        None,
    )
    assert (fit.brier_before is None) == (not outcomes)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_partial_recovery_targets_and_predictions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = partial_recovery_model(spark, data_dir)
    assert_same_table(
        result_df.select("id_cxc", "observed_share"),
        run_duckdb(OBSERVED_RECOVERY_SQL, data_dir),
    )
    result_pdf = result_df.toPandas()
    holdout_pdf = result_pdf[result_pdf.in_holdout]
    n_observed = result_pdf.observed_share.count()
    assert result_pdf.predicted_share.between(0, 1).all()
    assert (
        len(holdout_pdf)
        == holdout_pdf.observed_share.count()
        == math.ceil(n_observed / 5)
    )
    if n_observed >= 1000:
        baseline = result_pdf[~result_pdf.in_holdout].observed_share.mean()
        mse = ((holdout_pdf.predicted_share - holdout_pdf.observed_share) ** 2).mean()
        assert mse < ((baseline - holdout_pdf.observed_share) ** 2).mean()


@pytest.mark.parametrize(
    ("n_observed", "predicted"), [(0, 0), (1, 0), (2, 0.5), (6, 0.5)]
)
def test_partial_recovery_handles_few_or_no_observations(
    spark, tmp_path, n_observed, predicted
):
    data_dir = write_data_folder(
        tmp_path,
        ar_ledger=[make_receivable(i, 100, 20) for i in range(8)],
        ar_feed=[message(i, i, 100, 60) for i in range(n_observed)],
    )
    estimates = (
        partial_recovery_model(spark, data_dir)
        .select("predicted_share", "expected_extra")
        .collect()
    )
    assert estimates == [(predicted, 80 * predicted)] * 8
