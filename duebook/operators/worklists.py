"""Worklists for the collections team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, when

from duebook.functions import payments
from duebook.functions.rounding import ratio
from duebook.operators.accounts import ACCOUNT_TOTALS, account_measures
from duebook.operators.lookup import as_lookup_table, join_group_values
from duebook.operators.ordering import with_running_totals
from duebook.operators.risk import filter_open_items


def rank_collection_priority(
    scored: DataFrame, reminder_threshold: float = 0.6, active_threshold: float = 0.2
) -> DataFrame:
    """Rank open receivables by value at risk, adding the cumulative share of risk and a collection treatment.

    The treatment is REMINDER for probabilities of at least `reminder_threshold`, and ACTIVE below `active_threshold`.
    """
    items = filter_open_items(scored).select(
        "id_cxc", "num_cta", "valor_en_riesgo", "prob_pago"
    )
    ranked = with_running_totals(
        items,
        [desc("valor_en_riesgo"), "id_cxc"],
        {"rows": "1", "risk": "valor_en_riesgo"},
    )
    prob = col("prob_pago")
    return ranked.select(
        "id_cxc",
        "num_cta",
        "valor_en_riesgo",
        col("running_rows").alias("priority"),
        ratio("running_risk", "total_risk").alias("cumulative_share"),
        when(prob >= reminder_threshold, "REMINDER")
        .when(prob < active_threshold, "ACTIVE")
        .alias("treatment"),
    )


def build_large_amount_watchlist(
    receivables: DataFrame, min_amount: int = 20_000
) -> DataFrame:
    """Return open receivables billed at `min_amount` or more, with their account's history and open balance."""
    is_open = payments.is_open()
    is_watchlisted = is_open & (col("vlr_original") >= min_amount)
    measures = account_measures()
    accounts = receivables.groupBy("num_cta").agg(
        *ACCOUNT_TOTALS.aggregates(),
        count_if(is_watchlisted).alias("n_listed"),
        count_if(is_open).alias("n_open_cliente"),
        F.sum(when(is_open, col("vlr_pendiente_pago"))).alias("saldo_cliente"),
    )
    history = accounts.filter("n_listed > 0").withColumns(measures)
    history = as_lookup_table(
        history.select(
            "num_cta", "n_listed", *measures, "n_open_cliente", "saldo_cliente"
        )
    )
    columns = (
        "producto",
        "tipo_transaccion",
        "estado_pago",
        "vlr_original",
        "vlr_pendiente_pago",
        "antiguedad_dias",
    )
    watchlist = receivables.filter(is_watchlisted).select("id_cxc", "num_cta", *columns)
    return join_group_values(watchlist, history, ["num_cta"], size="n_listed").drop(
        "n_listed"
    )


def first_default_alerts(receivables: DataFrame) -> DataFrame:
    """Return the first open receivable, open balance and counts of later receivables for each account in debt."""
    is_open = payments.is_open()
    # Pre-aggregate by account and day, so the window size is bounded by the number of days even for skewed accounts.
    daily_totals = (
        receivables.filter("num_cta IS NOT NULL AND fecha_creacion IS NOT NULL")
        .groupBy("num_cta", "fecha_creacion")
        .agg(
            expr("count(*) AS n_rows"),
            F.sum(payments.flag(is_open)).alias("n_open"),
            F.sum(when(is_open, col("vlr_pendiente_pago"))).alias("saldo"),
            F.min(when(is_open, col("id_cxc"))).alias("first_open_id"),
        )
    )
    first_open_date = expr(
        "min(if(n_open > 0, fecha_creacion, NULL)) OVER (PARTITION BY num_cta)"
    )
    return (
        daily_totals.withColumn("first_day", first_open_date)
        .filter("fecha_creacion >= first_day")
        .groupBy("num_cta")
        .agg(
            expr("min(if(fecha_creacion = first_day, first_open_id, NULL)) AS id_cxc"),
            expr("min(fecha_creacion) AS fecha_creacion"),
            expr("sum(n_open) AS n_open"),
            expr("sum(saldo) AS saldo"),
            expr("sum(if(fecha_creacion > first_day, n_rows, 0)) AS n_later"),
            expr("sum(if(fecha_creacion > first_day, n_open, 0)) AS n_later_open"),
        )
    )
