"""Tests for trained models, using production hyperparameters unless a test overrides them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from duebook.errors import MissingInputError
from duebook.model.classifiers import CANDIDATES, LogisticBaseline, RandomForest
from duebook.model.experiment import Experiment
from duebook.model.features import ALL_PREDICTORS, Predictors, model_features
from duebook.model.leakage import evaluate_history_leakage
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import Preprocessing, TrainingSet
from duebook.operators.evaluation import CONFUSION_COUNTS
from duebook.queries import modelling
from duebook.queries.common import load_receivables
from tests.builders import make_enriched_receivables, make_receivable, write_data_folder
from tests.comparison import assert_same_table
from tests.model_checks import TINY_BOOSTING, TINY_CANDIDATES, pairwise_auc


@pytest.fixture(scope="module")
def odd_experiment(spark, odd_dir) -> Experiment:
    return Experiment(load_receivables(spark, odd_dir))


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (modelling.fit_logistic, 0.85),
        (modelling.fit_random_forest, 0.9),
        (modelling.fit_gradient_boosting, 0.9),
    ],
)
def test_models_meet_minimum_holdout_auc(spark, medium_dir, query, least_auc):
    result_df = query(spark, medium_dir)
    assert_same_table(
        result_df.drop("score"), modelling.stratified_split(spark, medium_dir)
    )
    scores_pdf = result_df.toPandas()
    holdout_pdf = scores_pdf[scores_pdf.in_holdout]
    assert scores_pdf.score.between(0, 1).all()
    assert pairwise_auc(holdout_pdf.pagado_total, holdout_pdf.score) >= least_auc
    assert holdout_pdf.score.mean() == pytest.approx(
        holdout_pdf.pagado_total.mean(), abs=0.05
    )


def test_cross_validation(spark, small_dir):
    ranked_pdf = (
        modelling.cross_validate(spark, small_dir)
        .toPandas()
        .set_index("modelo")
        .sort_values("ranking")
    )
    assert set(ranked_pdf.index) == {candidate.name for candidate in CANDIDATES}
    assert ranked_pdf.ranking.tolist() == [1, 2, 3]
    assert ranked_pdf.auc_cv_media.is_monotonic_decreasing
    assert ranked_pdf.auc_cv_media.tolist() == pytest.approx(
        [np.mean(fold_aucs) for fold_aucs in ranked_pdf.auc_folds]
    )
    assert ranked_pdf.auc_cv_desv.tolist() == pytest.approx(
        [np.std(fold_aucs) for fold_aucs in ranked_pdf.auc_folds]
    )
    assert (
        ranked_pdf.auc_cv_media.min() >= 0.85
        and ranked_pdf.auc_cv_media.max() >= 0.9
        and ranked_pdf.auc_cv_desv.max() < 0.06
    )

    features_df = Experiment(load_receivables(spark, small_dir)).rows
    reference_model = PaymentModel.fit(
        TrainingSet.prepare(features_df.where("fold IN (1, 3, 4, 5)")),
        LogisticBaseline(),
    )
    validation_pdf = reference_model.score(features_df.where("fold = 2")).toPandas()
    assert ranked_pdf.auc_folds[reference_model.name][1] == pytest.approx(
        pairwise_auc(validation_pdf.pagado_total, validation_pdf.score)
    )


def test_train_best_reports_holdout_metrics_for_best_candidate(spark, small_dir):
    report_pdf = modelling.train_best(spark, small_dir).toPandas()
    mean_aucs = (
        report_pdf[report_pdf.metrica == "auc_cv_media"].set_index("modelo").valor
    )
    holdout_pdf = report_pdf[report_pdf.etapa == "test_holdout_20pct"].set_index(
        "metrica"
    )
    true_neg, false_pos, false_neg, true_pos = counts = holdout_pdf.valor[
        list(CONFUSION_COUNTS)
    ]
    assert len(report_pdf) == 16
    assert mean_aucs[holdout_pdf.modelo].tolist() == [mean_aucs.max()] * 10
    assert counts.sum() == math.ceil(load_receivables(spark, small_dir).count() / 5)
    assert holdout_pdf.valor["precision"] == pytest.approx(
        true_pos / (true_pos + false_pos), abs=5e-5
    )
    assert holdout_pdf.valor["recall"] == pytest.approx(
        true_pos / (true_pos + false_neg), abs=5e-5
    )
    assert holdout_pdf.valor["accuracy"] == pytest.approx(
        (true_pos + true_neg) / counts.sum(), abs=5e-5
    )
    assert holdout_pdf.valor["auc_roc"] >= 0.9 and holdout_pdf.valor["brier"] <= 0.12


def test_account_history_improves_auc(spark, small_dir):
    (result,) = modelling.feature_ablation(spark, small_dir).collect()
    assert result.n_holdout == math.ceil(load_receivables(spark, small_dir).count() / 5)
    assert result.auc_con_historial_loo >= 0.9 and result.auc_sin_historial_loo >= 0.55
    assert (
        0.05
        <= result.gain
        == pytest.approx(result.auc_con_historial_loo - result.auc_sin_historial_loo)
    )


def test_detects_history_leakage_with_random_labels(spark):
    rng = random.Random(3)
    rows = [make_receivable(i, 100, rng.choice([0, 100])) for i in range(2000)]
    metrics = {
        row.history: row
        for row in evaluate_history_leakage(
            make_enriched_receivables(spark, rows), TINY_BOOSTING
        ).collect()
    }
    assert (
        metrics["whole_ledger"].n_holdout == metrics["training_rows"].n_holdout == 400
    )
    assert (metrics["whole_ledger"].auc, metrics["training_rows"].auc) == (1, 0.5)


def test_feature_importance_is_highest_for_history_and_low_for_calendar(
    spark, small_dir
):
    ranked_pdf = (
        modelling.predictor_importance(spark, small_dir)
        .toPandas()
        .set_index("predictor")
        .sort_values("ranking")
    )
    assert set(ranked_pdf.index) == set(ALL_PREDICTORS.names)
    assert (
        ranked_pdf.importance.sum() == pytest.approx(1)
        and ranked_pdf.importance.is_monotonic_decreasing
    )
    assert ranked_pdf.index[0].endswith("_loo")
    assert (
        ranked_pdf.importance[["mes_creacion", "dia_semana_creacion"]]
        .between(0, 0.15)
        .all()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_logistic_weights_reach_newtons_method_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features_df = model_features(load_receivables(spark, data_dir))
    features_pdf = Preprocessing.fit(features_df).transform(features_df).toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(features_pdf)), np.stack(features_pdf.features)]
    )
    labels = features_pdf.pagado_total.to_numpy()
    penalty_mask = np.arange(design_matrix.shape[1]) > 0

    def compute_loss(weights):
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
            + (weights[penalty_mask] ** 2).sum() / 2
        )

    newton_weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ newton_weights))
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + np.diag(penalty_mask)
        newton_weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + newton_weights * penalty_mask
        )

    terms_pdf = (
        modelling.logistic_weights(spark, data_dir).toPandas().sort_values("term")
    )
    assert list(terms_pdf.predictor.unique()) == ["intercept", *ALL_PREDICTORS.names]
    assert compute_loss(terms_pdf.weight.to_numpy()) == pytest.approx(
        compute_loss(newton_weights), rel=1e-6
    )


@pytest.mark.parametrize("paid", [0, 100])
def test_models_handle_single_class_ledger(spark, tmp_path, paid):
    rows = [make_receivable(i, 100, paid, num_cta=i % 7) for i in range(30)]
    weights_df = modelling.logistic_weights(
        spark, write_data_folder(tmp_path, ar_ledger=rows)
    )
    assert {row.weight for row in weights_df.collect()} == {None}
    experiment = Experiment(make_enriched_receivables(spark, rows))
    for candidate in TINY_CANDIDATES:
        assert (
            experiment.fit(candidate).score(experiment.rows).toPandas().score.round()
            == paid / 100
        ).all()


def test_reloaded_model_predicts_same_probabilities(spark, small_dir):
    scores_pdf = modelling.model_roundtrip(spark, small_dir).toPandas()
    assert scores_pdf.prob_pago.equals(
        scores_pdf.prob_reloaded
    ) and scores_pdf.prob_pago.equals(scores_pdf.prob_pago.round(4))
    assert pairwise_auc(scores_pdf.pagado_total, scores_pdf.prob_reloaded) >= 0.9


def test_save_overwrites_existing_model_of_any_type(spark, tmp_path, odd_experiment):
    with pytest.raises(MissingInputError):
        PaymentModel.load(spark, str(tmp_path))
    for candidate in (
        LogisticBaseline(max_iterations=3),
        RandomForest(trees=7),
        TINY_BOOSTING,
    ):
        model = odd_experiment.fit(candidate)
        model.save(str(tmp_path))
        loaded_model = PaymentModel.load(spark, str(tmp_path))
        assert (loaded_model.name, loaded_model.preprocessing.layout()) == (
            candidate.name,
            model.preprocessing.layout(),
        )
        assert_same_table(
            loaded_model.score(odd_experiment.rows), model.score(odd_experiment.rows)
        )
        assert (
            loaded_model.score(odd_experiment.rows).toPandas().score.between(0, 1).all()
        )


def test_large_ledger_trains_single_forest_bootstrapped_from_all_rows(
    spark, medium_dir
):
    experiment = Experiment(load_receivables(spark, medium_dir))
    (forest,) = experiment.fit(RandomForest()).classifier.stages
    n_training_rows = experiment.rows.where("NOT in_holdout").count()
    assert n_training_rows > 8000 and (forest.getNumTrees, forest.getSeed()) == (
        400,
        42,
    )
    sample_size = forest._java_obj.trees()[399].rootNode().impurityStats().count()
    assert sample_size == pytest.approx(n_training_rows, rel=0.05)


def test_scoring_ignores_outcome_columns(odd_experiment):
    model = odd_experiment.fit(LogisticBaseline())
    outcome_columns = {
        "pagado_total": lit(1),
        "estado_pago": lit("PAGADO"),
        "vlr_pendiente_pago": lit(0),
    }
    altered_df = model.score(odd_experiment.rows.withColumns(outcome_columns))
    assert_same_table(
        altered_df.select("id_cxc", "score"),
        model.score(odd_experiment.rows).select("id_cxc", "score"),
    )


def test_training_ignores_holdout_labels_and_input_partitioning(
    spark, odd_dir, odd_experiment
):
    altered_experiment = Experiment(load_receivables(spark, odd_dir).repartition(5))
    altered_experiment.rows = altered_experiment.rows.withColumn(
        "pagado_total", expr("if(in_holdout, 1 - pagado_total, pagado_total)")
    )
    baseline_df, altered_df = (
        experiment.fit(RandomForest(trees=5)).score(odd_experiment.rows)
        for experiment in (odd_experiment, altered_experiment)
    )
    assert_same_table(baseline_df, altered_df)


def test_preprocessing_raises_on_too_many_categories(odd_experiment):
    with pytest.raises(ValueError, match="more than 5 categories"):
        Preprocessing.fit(odd_experiment.rows, Predictors(max_categories=5))
