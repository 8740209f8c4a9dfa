"""Queries that build features, split the ledger, and train, compare and explain the payment models."""

from pyspark.sql import DataFrame, SparkSession

from duebook.model import explanation, features, leakage, sampling
from duebook.model.classifiers import (
    BOOSTING,
    ModelCandidate,
    LogisticBaseline,
    RandomForest,
)
from duebook.model.encoders import (
    OneHotEncoder,
    Scaler,
    TargetEncoder,
    encode_out_of_fold,
)
from duebook.model.experiment import Experiment
from duebook.model.features import ALL_PREDICTORS, LABEL
from duebook.model.partial_recovery import predict_further_recovery
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import Preprocessing
from duebook.operators.evaluation import rank_candidates
from duebook.queries import sql_parts as sql
from duebook.queries.common import (
    cast_decimals_to_double,
    load_distinct_messages,
    load_receivables,
    load_repartitioned_receivables,
    create_temporary_outputs,
)
from duebook.sources.inputs import DataFolder
from duebook.sources.scratch import create_work_folder, stage_as_parquet


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's feature table with leave-one-out account history."""
    return cast_decimals_to_double(
        features.model_features(load_repartitioned_receivables(spark, data_dir))
    )


MODEL_FEATURES_SQL = f"""
SELECT id_cxc, pagado_total, estado_pago, billed / 100 AS vlr_original, owed / 100 AS vlr_pendiente_pago, producto,
    tipo_transaccion, cod_trn, rango_monto, mes_creacion, dia_semana_creacion, antiguedad_dias,
    n_others + 1 AS n_cxc_cliente,
    {sql.round_half_away("10000 * others_settled", "n_others")} / 10000 AS pct_pagadas_cliente_loo,
    if(rate IS NULL, NULL, {sql.round_half_away("coalesce(others_rates, 0)", "n_others")} / 10000)
        AS tasa_recuperacion_cliente_loo,
    ln(if(billed > -100, (100 + billed) / 100, NULL)) AS vlr_original_log
FROM (
    SELECT *, count(*) OVER rest AS n_others, sum(pagado_total) OVER rest AS others_settled,
        sum(rate) OVER rest AS others_rates
    FROM {sql.RECEIVABLES}
    WINDOW rest AS (
        PARTITION BY num_cta ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))"""


def label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receivable count and the fully paid fraction, which is the base rate for model evaluation."""
    return features.label_rate(load_receivables(spark, data_dir))


LABEL_RATE_SQL = (
    f"SELECT count(*) AS n_cxc, avg(pagado_total) AS paid_share FROM {sql.RECEIVABLES}"
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the five numeric predictors to zero mean and unit variance, and save the fitted scaler."""
    features_df = features.model_features(
        load_repartitioned_receivables(spark, data_dir)
    )
    numeric_df = stage_as_parquet(
        cast_decimals_to_double(features_df.select("id_cxc", *ALL_PREDICTORS.numeric))
    )
    scaler = Scaler.fit(numeric_df, ALL_PREDICTORS.numeric)
    scaler.save(spark, f"{create_work_folder(spark, 'scaling')}/scaler.json")
    scaled_columns = scaler.columns()
    return numeric_df.withColumns(scaled_columns).select("id_cxc", *scaled_columns)


_SCALED = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1), 0) AS {name}_z"
    for name in ALL_PREDICTORS.numeric
)
STANDARD_SCALE_SQL = f"SELECT id_cxc, {_SCALED} FROM ({MODEL_FEATURES_SQL})"


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed's four low-cardinality predictors using the categories in the ledger."""
    encoder = OneHotEncoder.fit(
        load_receivables(spark, data_dir), ALL_PREDICTORS.one_hot
    )
    messages_df = load_distinct_messages(spark, data_dir).select(
        "feed_seq", *ALL_PREDICTORS.one_hot
    )
    return encoder.transform(messages_df).drop(*ALL_PREDICTORS.one_hot)


_INDICATORS = ", ".join(
    f"""(SELECT coalesce(list((known IS NOT DISTINCT FROM message.{name}::VARCHAR)::INT ORDER BY known NULLS LAST), [])
        FROM (SELECT DISTINCT {name}::VARCHAR AS known FROM item)) AS {name}_hot"""
    for name in ALL_PREDICTORS.one_hot
)
ONE_HOT_SQL = f"WITH item AS {sql.RECEIVABLES} SELECT feed_seq, {_INDICATORS} FROM {sql.MESSAGES} AS message"


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the feed's transaction types with smoothed paid rates from the ledger, and save the encoder."""
    encoder = TargetEncoder.fit(
        load_receivables(spark, data_dir), ALL_PREDICTORS.target_encoded
    )
    encoder.save(spark, create_work_folder(spark, "encoding"))
    encoded_df = encoder.transform(
        load_distinct_messages(spark, data_dir), row_id="feed_seq"
    )
    return encoded_df.select("feed_seq", encoder.column, "encoded")


_SMOOTHED = "coalesce(g + (m - g) * n * g * (1 - g) / nullif(n * g * (1 - g) + m * (1 - m), 0), g) AS encoded"
TARGET_ENCODE_SQL = f"""
SELECT feed_seq, tipo_transaccion, {_SMOOTHED}
FROM (SELECT *, (SELECT avg(pagado_total) FROM {sql.RECEIVABLES}) AS g FROM {sql.MESSAGES})
LEFT JOIN (SELECT tipo_transaccion AS known, count(*) AS n, avg(pagado_total) AS m FROM {sql.RECEIVABLES} GROUP BY ALL)
ON tipo_transaccion IS NOT DISTINCT FROM known"""


def target_encode_crossfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each ledger row's transaction type using the other four folds to prevent label leakage."""
    df = load_receivables(spark, data_dir).select(
        "id_cxc", ALL_PREDICTORS.target_encoded, LABEL
    )
    return encode_out_of_fold(df, ALL_PREDICTORS.target_encoded, "fold")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors for the feed's messages using preprocessing fitted on the ledger."""
    ledger_df = load_repartitioned_receivables(spark, data_dir)
    history_totals = features.history_totals(ledger_df)
    train_df = stage_as_parquet(
        features.model_features(ledger_df, history_totals).select(
            LABEL, *ALL_PREDICTORS.names
        )
    )
    messages_df = features.with_unseen_row_features(
        load_distinct_messages(spark, data_dir), history_totals, row_id="feed_seq"
    )
    return (
        Preprocessing.fit(train_df)
        .transform(messages_df, row_id="feed_seq")
        .select("feed_seq", "features")
    )


_MESSAGE_NUMBERS = ", ".join(
    f"""coalesce((predictor.{name} - (SELECT avg({name}) FROM training))
        / coalesce((SELECT nullif(stddev_pop({name}), 0) FROM training), 1), 0)"""
    for name in ALL_PREDICTORS.numeric
)
ASSEMBLE_FEATURES_SQL = f"""
WITH training AS MATERIALIZED ({MODEL_FEATURES_SQL}),
account AS (
    SELECT num_cta AS account_id, count(*) AS n, sum(pagado_total) AS settled, coalesce(sum(rate), 0) AS rates
    FROM {sql.RECEIVABLES} GROUP BY ALL),
predictor AS (
    SELECT feed_seq, ln(if(billed > -100, (100 + billed) / 100, NULL)) AS vlr_original_log, antiguedad_dias,
        coalesce(n, 0) + 1 AS n_cxc_cliente, {sql.round_half_away("10000 * settled", "n")} / 10000 AS pct_pagadas_cliente_loo,
        if(rate IS NULL, NULL, {sql.round_half_away("rates", "n")} / 10000) AS tasa_recuperacion_cliente_loo
    FROM {sql.MESSAGES} LEFT JOIN account ON num_cta IS NOT DISTINCT FROM account_id)
SELECT feed_seq,
    list_concat(
        [{_MESSAGE_NUMBERS}], producto_hot, rango_monto_hot, mes_creacion_hot, dia_semana_creacion_hot, [encoded]
    ) AS features
FROM predictor JOIN ({ONE_HOT_SQL}) USING (feed_seq) JOIN ({TARGET_ENCODE_SQL}) USING (feed_seq)"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible 20% of the ledger as the holdout set, stratified by label."""
    df = load_receivables(spark, data_dir).select("id_cxc", LABEL)
    return df.withColumn("in_holdout", sampling.is_holdout(df))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign holdout rows to fold 0 and training rows to five reproducible, stratified folds."""
    df = load_receivables(spark, data_dir).select("id_cxc", LABEL)
    return df.withColumn("fold", sampling.assign_holdout_and_folds(df))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training split and score every receivable."""
    return _fit_and_score(spark, data_dir, LogisticBaseline())


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score every receivable."""
    return _fit_and_score(spark, data_dir, RandomForest())


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees (GBT) on the training split and score every receivable."""
    return _fit_and_score(spark, data_dir, BOOSTING)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three candidate models by five-fold cross-validated AUC on the training split."""
    return rank_candidates(
        Experiment(load_repartitioned_receivables(spark, data_dir)).cross_validate()
    )


def train_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a model by cross-validation, refit it, evaluate it on the holdout, and return the metrics report."""
    selection = Experiment(
        load_repartitioned_receivables(spark, data_dir)
    ).select_best()
    selection.winner.save(create_temporary_outputs(spark).model_path)
    return selection.report


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of account history features to the GBT model's holdout AUC."""
    return cast_decimals_to_double(
        Experiment(load_repartitioned_receivables(spark, data_dir)).history_ablation()
    )


def history_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GBT model's holdout metrics with and without holdout rows in the account history features."""
    return leakage.evaluate_history_leakage(
        load_repartitioned_receivables(spark, data_dir)
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GBT model and return each receivable's probability before and after saving and reloading the model."""
    experiment = Experiment(load_repartitioned_receivables(spark, data_dir))
    model = experiment.fit(BOOSTING)
    path = create_temporary_outputs(spark).model_path
    model.save(path)
    reloaded_scores_df = (
        PaymentModel.load(spark, path)
        .score(experiment.rows)
        .withColumnRenamed("prob_pago", "prob_reloaded")
    )
    return cast_decimals_to_double(
        model.score(reloaded_scores_df.drop("score")).select(
            "id_cxc", LABEL, "prob_pago", "prob_reloaded"
        )
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the logistic baseline fitted on the full ledger, to identify payment drivers."""
    return explanation.logistic_weights(
        stage_as_parquet(
            features.model_features(load_repartitioned_receivables(spark, data_dir))
        )
    )


def predictor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten predictors by GBT feature importance."""
    return explanation.predictor_importance(
        Experiment(load_repartitioned_receivables(spark, data_dir)).fit(BOOSTING)
    )


def partial_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the recoverable share of each partially paid receivable's balance, using labels from later snapshots."""
    return predict_further_recovery(
        load_receivables(spark, data_dir), DataFolder(spark, data_dir).feed()
    )


OBSERVED_RECOVERY_SQL = f"""
SELECT item.id_cxc,
    if(later.paid IS NULL, NULL, least(greatest((later.paid - item.paid) / item.owed, 0), 1)) AS observed_share
FROM {sql.RECEIVABLES} AS item
LEFT JOIN {sql.LATEST_MESSAGES} AS later ON later.id_cxc = item.id_cxc AND later.fecha_corte > item.fecha_corte
WHERE item.paid > 0 AND item.owed > 0"""


def _fit_and_score(
    spark: SparkSession, data_dir: str, candidate: ModelCandidate
) -> DataFrame:
    experiment = Experiment(load_repartitioned_receivables(spark, data_dir))
    return (
        experiment.fit(candidate)
        .score(experiment.rows)
        .select("id_cxc", LABEL, "in_holdout", "score")
    )
