"""Predict additional recovery on partially paid receivables, which the probability of full payment does not capture."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull, lit, when

from duebook.functions import payments
from duebook.functions.rounding import ratio
from duebook.model.encoders import Scaler
from duebook.model.features import with_model_features
from duebook.model.sampling import is_holdout
from duebook.operators.versions import with_later_version
from duebook.sources.scratch import stage_as_parquet

# Features as of the ledger's cut-off date. Out-of-range rates become null and magnitudes are log-transformed, so that
# dirty rows cannot skew the regression.
PREDICTORS = {
    "account_paid_share": "pct_pagadas_cliente_loo",
    "account_recovery": "if(tasa_recuperacion_cliente_loo BETWEEN 0 AND 1, tasa_recuperacion_cliente_loo, NULL)",
    "account_size": "ln(n_cxc_cliente)",
    "own_recovery": "if(tasa_recuperacion BETWEEN 0 AND 1, tasa_recuperacion, NULL)",
    "balance": "log1p(vlr_pendiente_pago)",
    "age": "log1p(antiguedad_dias)",
    "days_since_payment": "log1p(datediff(fecha_corte, fecha_ultimo_pago))",
}
RIDGE_PENALTY = 0.01


def predict_further_recovery(receivables: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the observed and predicted share of the balance later recovered for each partially paid receivable.

    Fits a single-pass ridge regression on rows whose later version provides the outcome, holding out 20% of them.
    If there are no training rows, the predicted recovery is zero.
    """
    partially_paid = with_model_features(receivables).filter(
        payments.has_payment() & payments.is_open()
    )
    recovered_share = ratio("later.vlr_pagado - vlr_pagado", "vlr_pendiente_pago")
    features = stage_as_parquet(
        with_later_version(partially_paid, feed).select(
            "id_cxc",
            "vlr_pendiente_pago",
            _clip_share(recovered_share).alias("observed_share"),
            *(
                expr(f"double({predictor}) AS {name}")
                for name, predictor in PREDICTORS.items()
            ),
        )
    )
    has_label = isnotnull("observed_share")
    features = features.withColumn(
        "in_holdout", has_label & is_holdout(features.filter(has_label), by="0")
    )
    is_training = has_label & ~col("in_holdout")

    if features.filter(is_training).isEmpty():
        predicted = features.withColumn("prediction", lit(0.0))
    else:
        scaler = Scaler.fit(features.filter(is_training), list(PREDICTORS))
        vectors = features.withColumn(
            "features", array_to_vector(array(*scaler.columns().values()))
        )
        regression = LinearRegression(
            labelCol="observed_share", regParam=RIDGE_PENALTY, solver="normal"
        )
        predicted = regression.fit(vectors.filter(is_training)).transform(vectors)
    return predicted.withColumn(
        "predicted_share", _clip_share(col("prediction"))
    ).selectExpr(
        "id_cxc",
        "observed_share",
        "in_holdout",
        "predicted_share",
        "predicted_share * vlr_pendiente_pago AS expected_extra",
    )


def _clip_share(share: Column) -> Column:
    return when(share < 0, 0.0).when(share > 1, 1.0).otherwise(share)
