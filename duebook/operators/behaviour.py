"""Payment behaviour: survival curves, point-in-time account history and account-adjusted risk by transaction type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, product, when, zeroifnull

from duebook.functions import payments
from duebook.functions.rounding import ratio
from duebook.operators.lookup import as_lookup_table, join_group_values
from duebook.operators.totals import AdditiveAggregates, unpivot_dimensions

SURVIVAL_DIMENSIONS = ("rango_monto", "tipo_transaccion")


def history_at_creation(receivables: DataFrame) -> DataFrame:
    """Compute each receivable's account history as of the day before its creation, to avoid target leakage.

    `n_earlier` counts the account's earlier receivables, `n_settled` counts those already paid in full, and
    `vlr_unsettled` is the amount billed for the rest. Rows without a creation date get nulls and are excluded from
    every history.
    """
    settled_with_date = "pagado_total = 1 AND fecha_ultimo_pago IS NOT NULL"
    settlement_date = (
        f"if({settled_with_date}, greatest(fecha_creacion, fecha_ultimo_pago), NULL)"
    )
    events = receivables.filter("fecha_creacion IS NOT NULL").selectExpr(
        "num_cta",
        f"stack(2, fecha_creacion, 1, 0, vlr_original, {settlement_date}, 0, 1, -vlr_original)"
        " AS (fecha_creacion, created, settled, billed)",
    )
    event_aggs = AdditiveAggregates(
        created="sum(created)", settled="sum(settled)", billed="sum(billed)"
    )
    # Aggregating per account and day bounds each window partition by the date range, however large the account.
    daily = event_aggs.of(
        events.filter("fecha_creacion IS NOT NULL"), ["num_cta", "fecha_creacion"]
    )
    window = (
        Window.partitionBy("num_cta")
        .orderBy("fecha_creacion")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = {
        "n_earlier": "created",
        "n_settled": "settled",
        "vlr_unsettled": "billed",
    }
    cumulative = daily.withColumns(
        {
            name: zeroifnull(F.sum(delta).over(window))
            for name, delta in measures.items()
        }
    )
    history = as_lookup_table(
        cumulative.filter("created > 0").drop("settled", "billed")
    )
    df = receivables.select("id_cxc", "num_cta", "fecha_creacion")
    return join_group_values(
        df, history, ["num_cta", "fecha_creacion"], size="created"
    ).select(
        *df.columns,
        "n_earlier",
        "n_settled",
        ratio("n_settled", "n_earlier").alias("settled_share"),
        "vlr_unsettled",
    )


def payment_survival(receivables: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of the unsettled share by days elapsed, overall and by `SURVIVAL_DIMENSIONS`.

    Open receivables are right-censored at their age. Rows with an unknown balance, or an unknown or negative
    duration, are excluded.
    """
    days_to_payment = col("dias_creacion_a_pago")
    age = col("antiguedad_dias")
    days = when(payments.is_settled(), days_to_payment).when(payments.is_open(), age)
    outcome_aggs = AdditiveAggregates(
        n_settled="sum(pagado_total)", n_open="sum(1 - pagado_total)"
    )
    counts = outcome_aggs.of(
        receivables, [*SURVIVAL_DIMENSIONS, days.alias("days")]
    ).withColumn("total", lit(None))
    unpivoted = unpivot_dimensions(
        counts, ("total", *SURVIVAL_DIMENSIONS), "dimension", "category"
    ).filter("days >= 0")
    # There is one row per category and duration, so window partitions are bounded by the date range.
    window = Window.partitionBy("dimension", "category")
    at_risk = F.sum(expr("n_settled + n_open")).over(window.orderBy(desc("days")))
    risk_table = outcome_aggs.roll_up(
        unpivoted, ["dimension", "category", "days"]
    ).withColumn("n_at_risk", at_risk)
    survival = (
        product(expr("1 - n_settled / n_at_risk"))
        .over(window.orderBy("days"))
        .alias("share_unsettled")
    )
    return risk_table.select(
        "dimension", "category", "days", "n_at_risk", *outcome_aggs.names, survival
    )


def transaction_process_risk(receivables: DataFrame) -> DataFrame:
    """Compare actual and expected paid counts for each transaction type.

    The expected count uses each account's paid rate on its other types, so a `paid_ratio` below 1 suggests a problem
    with the collection process rather than the customers. Rows with a null account or type are excluded, and accounts
    with a single type do not contribute to the comparison.
    """
    totals = AdditiveAggregates(
        n_cxc="count(*)",
        paid="sum(pagado_total)",
        saldo="sum(greatest(vlr_pendiente_pago, 0))",
    ).of(
        receivables.dropna(subset=["num_cta", "tipo_transaccion"]),
        ["num_cta", "tipo_transaccion"],
    )
    # There is one row per account and type, so window partitions are bounded by the number of types.
    with_baseline = totals.selectExpr(
        "*",
        "sum(n_cxc) OVER (PARTITION BY num_cta) - n_cxc AS other_rows",
        "sum(paid) OVER (PARTITION BY num_cta) - paid AS other_paid",
    )
    type_aggs = AdditiveAggregates(
        n_cxc="sum(n_cxc)",
        saldo="sum(saldo)",
        n_compared="sum(if(other_rows > 0, n_cxc, 0))",
        n_paid="sum(if(other_rows > 0, paid, 0))",
        expected_paid="sum(if(other_rows > 0, n_cxc * (other_paid / other_rows), 0))",
    )
    return type_aggs.of(with_baseline, ["tipo_transaccion"]).withColumn(
        "paid_ratio", ratio("n_paid", "expected_paid")
    )
