"""Tests for the large training set code path, run on small datasets and compared with MLlib models."""

from fractions import Fraction

import numpy as np
import pytest

from duebook.model.binning import Binning
from duebook.model.classifiers import (
    GradientBoosting,
    LogisticBaseline,
    RandomForest,
    with_score,
)
from duebook.model.experiment import Experiment
from duebook.model.features import HISTORY
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import TrainingSet
from duebook.model.sampling import is_holdout
from duebook.queries.common import load_receivables
from tests.builders import make_enriched_receivables, make_receivable
from tests.model_checks import TINY_CANDIDATES, pairwise_auc


def prepare_large_training_set(rows) -> TrainingSet:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("duebook.model.preprocessing.MAX_UNPACKED_ROWS", 0)
        return TrainingSet.prepare(rows.where("NOT in_holdout"))


def collect_scores(scored_df) -> np.ndarray:
    return (
        scored_df.select("id_cxc", "score")
        .toPandas()
        .sort_values("id_cxc")
        .score.to_numpy()
    )


@pytest.fixture(scope="module")
def rows(spark, medium_dir):
    return Experiment(load_receivables(spark, medium_dir)).rows


@pytest.fixture(scope="module")
def large(rows) -> TrainingSet:
    return prepare_large_training_set(rows.repartition(3))


def test_packed_forest_bootstraps_from_all_rows_and_meets_minimum_auc(
    rows, large, monkeypatch
):
    monkeypatch.setattr("duebook.model.classifiers.BLOCK_ROWS", 8000)
    model = PaymentModel.fit(large, RandomForest())
    (forest,) = model.classifier.stages
    assert (forest.getNumTrees, forest.getSeed(), forest.getMinInstancesPerNode()) == (
        400,
        42,
        5,
    )
    sample_sizes = [
        tree.rootNode().impurityStats().count() for tree in forest._java_obj.trees()
    ]
    assert (
        sample_sizes == pytest.approx([large.size] * 400, rel=0.05)
        and len(set(sample_sizes)) > 100
    )

    holdout_pdf = model.score(rows.where("in_holdout")).toPandas()
    assert pairwise_auc(holdout_pdf.pagado_total, holdout_pdf.score) >= 0.9
    assert holdout_pdf.score.mean() == pytest.approx(
        holdout_pdf.pagado_total.mean(), abs=0.05
    )
    mllib_scored_df = with_score(
        model.preprocessing.transform(rows.where("in_holdout")), model.classifier
    )
    assert holdout_pdf.sort_values("id_cxc").score.to_numpy() == pytest.approx(
        collect_scores(mllib_scored_df), abs=1e-12
    )


def test_packing_preserves_all_rows_and_supports_over_256_categories(spark):
    columns = (
        "id AS id_cxc",
        "double(id % 2) AS label",
        "false AS set_aside",
        "double(id) AS x",
        "id % 301 AS kind",
    )
    df = spark.range(0, 1000, 1, 2).selectExpr(*columns)
    blocks = (
        Binning.fit(df, 1000, {"x": None, "kind": 300}, bins=4, seed=1)
        .pack(df, 1000)
        .collect()
    )
    codes = np.concatenate(
        [block.codes for block in sorted(blocks, key=lambda block: block.key)], axis=1
    )
    assert codes.T.tolist() == [[i // 250, i % 301] for i in range(1000)]


@pytest.mark.parametrize("paid", [0, 100])
def test_large_training_set_handles_single_class_and_constant_features(spark, paid):
    constant_df = Experiment(
        make_enriched_receivables(
            spark, [make_receivable(i, 100, paid) for i in range(-15, 15)]
        )
    ).rows
    training_set = prepare_large_training_set(constant_df)
    for candidate in TINY_CANDIDATES:
        assert (
            collect_scores(
                PaymentModel.fit(training_set, candidate).score(constant_df)
            ).round()
            == paid / 100
        ).all()


def test_packed_boosting_matches_mllib_trees_and_early_stopping(
    rows, large, monkeypatch
):
    monkeypatch.setattr("duebook.model.large_boosting.TREES_PER_CHECKPOINT", 2)
    candidate = GradientBoosting(max_depth=4, min_improvement=0.008)
    packed_model, mllib_model = (
        PaymentModel.fit(training_set, candidate)
        for training_set in (large, TrainingSet.prepare(rows.where("fold > 0")))
    )
    (packed_gbt,), (mllib_gbt,) = (
        packed_model.classifier.stages,
        mllib_model.classifier.stages,
    )
    assert (
        2 < packed_gbt.getNumTrees < candidate.max_trees
        and packed_gbt.treeWeights == mllib_gbt.treeWeights
    )

    # Two account history features can split the training rows identically, so either may be selected.
    train_val_df = rows.where("NOT in_holdout")
    train_df = train_val_df.where(
        ~is_holdout(train_val_df, Fraction(1, 10), candidate.seed + 1)
    )
    assert collect_scores(packed_model.score(train_df)) == pytest.approx(
        collect_scores(mllib_model.score(train_df)), abs=1e-6
    )
    history_mask = np.array(
        [predictor in HISTORY for predictor, _ in packed_model.preprocessing.layout()]
    )
    importances, expected_importances = (
        gbt.featureImportances.toArray() for gbt in (packed_gbt, mllib_gbt)
    )
    assert importances[~history_mask] == pytest.approx(
        expected_importances[~history_mask], abs=1e-5
    )
    assert importances[history_mask].sum() == pytest.approx(
        expected_importances[history_mask].sum(), abs=1e-5
    )


def test_reloaded_tree_model_uses_vectorized_scoring_and_preserves_scores(
    spark, tmp_path, rows, large
):
    model = PaymentModel.fit(large, GradientBoosting(max_trees=3))
    model.save(str(tmp_path))
    loaded_model = PaymentModel.load(spark, str(tmp_path))
    assert (
        "ArrowEvalPython"
        in loaded_model.score(rows)._jdf.queryExecution().executedPlan().toString()
    )
    expected = collect_scores(model.score(rows))
    assert collect_scores(loaded_model.score(rows)).tolist() == expected.tolist()
    mllib_scored_df = with_score(
        loaded_model.preprocessing.transform(rows), loaded_model.classifier
    )
    assert collect_scores(mllib_scored_df) == pytest.approx(expected, abs=1e-12)
    assert loaded_model.score(rows).columns == [*rows.columns, "score", "prob_pago"]


def test_large_training_set_uses_scalar_columns_and_fits_same_regression(rows, large):
    assert {dtype for _, dtype in large.inputs.dtypes} == {
        "bigint",
        "double",
    } and large.inputs.count() == large.size
    small = TrainingSet.prepare(rows.where("NOT in_holdout"))
    actual_df, expected_df = (
        PaymentModel.fit(training_set, LogisticBaseline(max_iterations=10)).score(rows)
        for training_set in (large, small)
    )
    assert collect_scores(actual_df) == pytest.approx(
        collect_scores(expected_df), abs=1e-9
    )


def test_large_training_set_is_materialized_only_on_request(spark):
    df = Experiment(
        make_enriched_receivables(
            spark, [make_receivable(i, 100, 100 * (i % 2)) for i in range(30)]
        )
    ).rows
    training_set = prepare_large_training_set(df)
    stored_set = training_set.stored()
    assert (
        set(training_set.inputs.inputFiles())
        == set(df.inputFiles())
        != set(stored_set.inputs.inputFiles())
    )
    assert sorted(stored_set.inputs.collect()) == sorted(training_set.inputs.collect())
    assert sorted(training_set.labels.collect()) == sorted(
        stored_set.inputs.select("id_cxc", "label").collect()
    )


def test_packing_limits_partition_count_by_size_and_parallelism(spark):
    columns = (
        "id AS id_cxc",
        "double(id % 2) AS label",
        "false AS set_aside",
        "id % 3 AS kind",
    )
    df = spark.range(0, 1000, 1, 4).selectExpr(*columns)
    binning = Binning({"kind": 2})
    assert binning.pack(df, 1000).getNumPartitions() == 1
    assert (
        binning.pack(df, 1000, 1).getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
