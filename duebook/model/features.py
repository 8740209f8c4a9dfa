"""The model's label and predictors.

A receivable's own paid amount, balance, recovery rate, status and payment date leak the label, so they are never used
as predictors. For the same reason, account history features are computed leave-one-out.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log1p

from duebook.functions.rounding import rounded_mean, rounded_share
from duebook.operators.accounts import account_totals
from duebook.operators.lookup import as_lookup_table, join_group_values

LABEL = "pagado_total"
HISTORY = ("n_cxc_cliente", "pct_pagadas_cliente_loo", "tasa_recuperacion_cliente_loo")

FEATURE_COLUMNS = (
    "id_cxc",
    LABEL,
    "estado_pago",
    "vlr_original",
    "vlr_pendiente_pago",
    "producto",
    "tipo_transaccion",
    "cod_trn",
    "rango_monto",
    "mes_creacion",
    "dia_semana_creacion",
    "antiguedad_dias",
    *HISTORY,
    "vlr_original_log",
)


@dataclass(frozen=True)
class Predictors:
    """A model's input columns, grouped by encoding and listed in feature vector order.

    Each one-hot category widens every row's vector, so training fails if the total exceeds `max_categories`.
    Either raise the limit or target-encode the column, since target encoding has no cardinality limit.
    """

    numeric: tuple[str, ...] = ("vlr_original_log", "antiguedad_dias", *HISTORY)
    one_hot: tuple[str, ...] = (
        "producto",
        "rango_monto",
        "mes_creacion",
        "dia_semana_creacion",
    )
    target_encoded: str = "tipo_transaccion"
    max_categories: int = 10_000

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.one_hot, self.target_encoded]

    def without_history(self) -> Self:
        return replace(
            self, numeric=tuple(name for name in self.numeric if name not in HISTORY)
        )


ALL_PREDICTORS = Predictors()


def history_totals(receivables: DataFrame) -> DataFrame:
    """Build the lookup table of per-account totals used to derive history features."""
    totals = account_totals(receivables)
    return as_lookup_table(
        totals.select("num_cta", "account_rows", "account_settled", "account_rates")
    )


def model_features(
    receivables: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return the `FEATURE_COLUMNS` of each receivable. Pass precomputed `history_totals` as `totals` if available."""
    return with_model_features(receivables, totals).selectExpr(*FEATURE_COLUMNS)


def with_model_features(
    receivables: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Add the log of the billed amount and the leave-one-out account history features."""
    if totals is None:
        totals = history_totals(receivables)
    joined = join_group_values(receivables, totals, ["num_cta"], size="account_rows")
    return _with_predictors(
        joined,
        "account_rows - 1",
        "account_settled - pagado_total",
        "account_rates - tasa_recuperacion",
    )


def with_unseen_row_features(
    new_receivables: DataFrame, ledger_totals: DataFrame, row_id: str = "id_cxc"
) -> DataFrame:
    """Add features to each new receivable as if it were the only row appended to the ledger.

    `ledger_totals` are the ledger's `history_totals`. New receivables never contribute to each other's history.
    """
    joined = join_group_values(
        new_receivables, ledger_totals, ["num_cta"], row_id=row_id
    )
    # As with ledger rows, the leave-one-out mean is null when the row's own recovery rate is null.
    loo_rate_sum = "if(tasa_recuperacion IS NULL, NULL, coalesce(account_rates, 0))"
    return _with_predictors(
        joined, "coalesce(account_rows, 0)", "account_settled", loo_rate_sum
    )


def label_rate(features: DataFrame) -> DataFrame:
    """Return one row with the receivable count and the fraction paid in full."""
    return features.selectExpr("count(*) AS n_cxc", f"avg({LABEL}) AS paid_share")


def _with_predictors(
    df: DataFrame, loo_count: str, loo_settled_count: str, loo_rate_sum: str
) -> DataFrame:
    return df.withColumns(
        {
            "n_cxc_cliente": expr(f"{loo_count} + 1"),
            "pct_pagadas_cliente_loo": rounded_share(loo_settled_count, loo_count),
            "tasa_recuperacion_cliente_loo": rounded_mean(loo_rate_sum, loo_count),
            "vlr_original_log": log1p("vlr_original"),
        }
    )
