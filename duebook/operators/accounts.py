"""Per-account payment history, and the wide table that joins it to every receivable.

An account consists of all rows with the same `num_cta`, across snapshots. Rows where it is null form a single account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from duebook.functions.rounding import rounded_mean, rounded_share
from duebook.operators.lookup import as_lookup_table, join_group_values
from duebook.operators.receivables import enrich_receivables
from duebook.operators.totals import AdditiveAggregates
from duebook.sources import schemas

ACCOUNT_TOTALS = AdditiveAggregates(
    account_rows="count(*)",
    account_settled="sum(pagado_total)",
    account_billed="sum(vlr_original)",
    account_billed_rows="count(vlr_original)",
    account_rates="sum(tasa_recuperacion)",
    account_rated_rows="count(tasa_recuperacion)",
)


def account_totals(receivables: DataFrame) -> DataFrame:
    """Aggregate `ACCOUNT_TOTALS` to one row per account."""
    return ACCOUNT_TOTALS.of(receivables, ["num_cta"])


def account_measures() -> dict[str, Column]:
    """Return expressions deriving row count, billed total, mean recovery rate and paid share from `ACCOUNT_TOTALS`."""
    return {
        "n_cxc_cliente": col("account_rows"),
        "vlr_total_cliente": expr(
            "if(account_billed_rows > 0, account_billed, NULL)"
        ).cast(schemas.MONEY_TOTAL),
        "tasa_recuperacion_cliente": rounded_mean(
            "account_rates", "account_rated_rows"
        ),
        "pct_pagadas_cliente": rounded_share("account_settled", "account_rows"),
    }


def with_account_history(df: DataFrame, receivables: DataFrame) -> DataFrame:
    """Join the four account measures, computed over `receivables`, to each row of `df`."""
    measures = account_measures()
    history = as_lookup_table(
        account_totals(receivables).withColumns(measures).select("num_cta", *measures)
    )
    return join_group_values(
        df.drop(*measures), history, ["num_cta"], size="n_cxc_cliente"
    )


def build_wide_table(ledger: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Build the 29-column table that feeds the models, charts and dashboard, with one row per ledger row.

    Appends the columns of `details`, which must have at most one row per `id_cxc`. The joins run before the derived
    columns are added, as those would nearly triple the shuffle size.
    """
    base_df = ledger if details is None else ledger.join(details, "id_cxc", "left")
    wide_df = enrich_receivables(
        with_account_history(base_df, enrich_receivables(ledger))
    )
    return wide_df.selectExpr(
        *schemas.WIDE_TABLE.names, *base_df.columns[len(ledger.columns) :]
    )
