"""Tests that downstream jobs reuse the training feature table without changing their results."""

from unittest.mock import Mock

import pytest

from duebook.model.classifiers import LogisticBaseline
from duebook.model.experiment import Experiment
from duebook.model.features import history_totals
from duebook.operators.receivables import enrich_receivables
from duebook.plans.model_upkeep_jobs import renew_model
from duebook.sources import schemas
from tests.builders import make_dataframe, message, make_receivable
from tests.comparison import assert_same_table


@pytest.fixture
def trained(spark, outputs):
    ledger_df = make_dataframe(
        spark,
        [make_receivable(i, 100, 100 * (i % 3 > 0), num_cta=i % 7) for i in range(40)],
    )
    feed_df = make_dataframe(
        spark,
        [message(i, 35 + i, 100, 100, num_cta=i) for i in range(10)],
        schemas.FEED,
    )
    experiment = Experiment(enrich_receivables(ledger_df))
    experiment.fit(LogisticBaseline(max_iterations=3)).save(outputs.model_path)
    return ledger_df, feed_df, experiment


def test_retraining_builds_features_only_for_merged_ledger(
    outputs, trained, monkeypatch
):
    ledger_df, feed_df, experiment = trained
    expected_df = renew_model(ledger_df, feed_df, outputs, max_auc_drop=1)
    monkeypatch.setattr(
        "duebook.model.features.history_totals",
        totals_spy := Mock(wraps=history_totals),
    )
    assert_same_table(
        renew_model(ledger_df, feed_df, outputs, max_auc_drop=1, before=experiment),
        expected_df,
    )
    assert totals_spy.call_count == 1
