"""Calendar table and precomputed portfolio measures for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, expr, grouping_id, month, year

from duebook.functions import dates
from duebook.functions.bands import AMOUNT_BANDS
from duebook.functions.rounding import ratio
from duebook.operators.kpis import (
    ALL_MEASURES,
    RECOVERY_AGGREGATES,
    with_recovery_measures,
)

FILTER_COLUMNS = ("producto", "rango_monto", "estado_pago", "periodo_creacion")
MATRIX_COLUMNS = ("pct_bajo", "pct_medio", "pct_alto", "pct_muy_alto")


def build_calendar_table(receivables: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the earliest creation date to the latest cut-off date."""
    date_range = receivables.selectExpr(
        "min(fecha_creacion) AS first_day", "max(fecha_corte) AS last_day"
    )
    days = date_range.filter("first_day <= last_day").selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS elapsed"
    )
    return days.select(date_add("first_day", "elapsed").alias("fecha")).withColumns(
        {
            "anio": year("fecha"),
            "mes": month("fecha"),
            "periodo": dates.period("fecha"),
            "dia_semana": dates.weekday("fecha"),
        }
    )


def compute_monthly_trends(receivables: DataFrame) -> DataFrame:
    """Compute origination, outstanding balance and recovery per month, including months with no receivables."""
    daily = RECOVERY_AGGREGATES.of(receivables, [expr("fecha_creacion AS fecha")])
    monthly = RECOVERY_AGGREGATES.roll_up(
        build_calendar_table(receivables).join(daily, "fecha", "left"), ["periodo"]
    )
    return monthly.select(
        "periodo",
        expr("coalesce(n_cxc, 0) AS n_cxc"),
        expr("coalesce(outstanding, 0) AS saldo"),
        ratio("100 * coalesce(paid, 0)", "billed").alias("pct_recuperado"),
    )


def compute_portfolio_measures(receivables: DataFrame) -> DataFrame:
    """Compute the recovery KPIs for every combination of the dashboard's `FILTER_COLUMNS`.

    `rolled_up` is the grouping ID, with one bit set per unapplied filter, and distinguishes subtotals from null groups.
    The cube runs on totals pre-aggregated at the finest grain, so receivables are aggregated once rather than 16 times.
    """
    cube = RECOVERY_AGGREGATES.of(receivables, FILTER_COLUMNS).cube(*FILTER_COLUMNS)
    totals = cube.agg(
        grouping_id().cast("int").alias("rolled_up"), *RECOVERY_AGGREGATES.sums()
    )
    return with_recovery_measures(totals).select(
        "rolled_up", *FILTER_COLUMNS, *ALL_MEASURES
    )


def build_product_amount_matrix(receivables: DataFrame) -> DataFrame:
    """Pivot the paid percentage to one row per product and one column per amount band. Empty cells are null."""
    band_aggs = (
        expr(f"avg(if(rango_monto = {label!r}, 100 * pagado_total, NULL)) AS {name}")
        for name, label in zip(MATRIX_COLUMNS, AMOUNT_BANDS.labels, strict=True)
    )
    return receivables.groupBy("producto").agg(*band_aggs)
