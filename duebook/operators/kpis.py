"""Recovery KPIs: amounts billed, amounts recovered and time to payment."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from duebook.functions.rounding import rounded_ratio
from duebook.operators.totals import AdditiveAggregates
from duebook.sources.scratch import materialize

RECOVERY_AGGREGATES = AdditiveAggregates(
    n_cxc="count(*)",
    n_settled="sum(pagado_total)",
    billed="sum(vlr_original)",
    n_billed="count(vlr_original)",
    paid="sum(vlr_pagado)",
    n_paid="count(vlr_pagado)",
    outstanding="sum(vlr_pendiente_pago)",
    n_outstanding="count(vlr_pendiente_pago)",
    days_to_pay="sum(dias_creacion_a_pago)",
    n_days_to_pay="count(dias_creacion_a_pago)",
)

AMOUNT_MEASURES = ("vlr_original", "vlr_pagado", "vlr_pendiente")
CORE_MEASURES = ("n_cxc", *AMOUNT_MEASURES, "pct_recuperacion_valor", "pct_cxc_pagadas")
ALL_MEASURES = (*CORE_MEASURES, "ticket_promedio", "dias_promedio_pago")


def with_recovery_measures(totals: DataFrame) -> DataFrame:
    """Derive `ALL_MEASURES` from `RECOVERY_AGGREGATES`. Sums and means with no non-null inputs are null."""
    return totals.withColumns(
        {
            "vlr_original": expr("if(n_billed > 0, billed, NULL)"),
            "vlr_pagado": expr("if(n_paid > 0, paid, NULL)"),
            "vlr_pendiente": expr("if(n_outstanding > 0, outstanding, NULL)"),
            "pct_recuperacion_valor": rounded_ratio("100 * paid", "billed", 2),
            "pct_cxc_pagadas": rounded_ratio("100 * n_settled", "n_cxc", 2),
            "ticket_promedio": rounded_ratio("billed", "n_billed", 2),
            "dias_promedio_pago": rounded_ratio("days_to_pay", "n_days_to_pay", 1),
        }
    )


def compute_recovery_kpis(
    receivables: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `ALL_MEASURES` for the receivables, grouped by `keys`."""
    return with_recovery_measures(RECOVERY_AGGREGATES.of(receivables, keys)).select(
        *keys, *ALL_MEASURES
    )


@dataclass(frozen=True)
class KpiReport:
    """Definition of a standard KPI report: its grouping keys, measures and sort order."""

    name: str
    label: str
    measures: tuple[str, ...]
    code: str | None = None
    largest_first: str | None = None

    @property
    def keys(self) -> list[str]:
        return [self.code, self.label] if self.code else [self.label]

    def order(self) -> list[Column]:
        """Return the sort order: `largest_first` descending, if set, then the keys as strings. Nulls sort lowest."""
        sort_keys = [expr(f"string({key})") for key in self.keys]
        return (
            [desc(self.largest_first), *sort_keys] if self.largest_first else sort_keys
        )

    def of(self, receivables: DataFrame) -> DataFrame:
        """Compute the unsorted report from the receivables."""
        return self.from_totals(RECOVERY_AGGREGATES.of(receivables, self.keys))

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Compute the report from `RECOVERY_AGGREGATES` already grouped by its keys."""
        report_df = with_recovery_measures(totals)
        if "pct_cxc" in self.measures:
            # The unpartitioned window runs over one row per group, not over individual receivables.
            report_df = report_df.withColumn("n_portfolio", expr("sum(n_cxc) OVER ()"))
            report_df = report_df.withColumn(
                "pct_cxc", rounded_ratio("100 * n_cxc", "n_portfolio", 2)
            )
        return report_df.select(*self.keys, *self.measures)

    def to_stacked(self, report_df: DataFrame) -> DataFrame:
        """Number the report's rows in sort order and map its keys to the columns shared by all reports."""
        return report_df.select(
            lit(self.name).alias("report"),
            row_number().over(Window.orderBy(*self.order())).alias("row_no"),
            expr(f"string({self.code or 'NULL'}) AS group_code"),
            col(self.label).alias("group_label"),
            *self.measures,
        )

    def from_stacked(self, stacked: DataFrame) -> DataFrame:
        """Extract this report with its original column names, sorted in a single partition for writing to a file."""
        report_df = (
            stacked.filter(col("report") == self.name)
            .coalesce(1)
            .sortWithinPartitions("row_no")
        )
        shared_keys = ["group_code", "group_label"] if self.code else ["group_label"]
        return report_df.select(*shared_keys, *self.measures).toDF(
            *self.keys, *self.measures
        )


BY_TRANSACTION = KpiReport(
    "metricas_por_transaccion",
    "tipo_transaccion",
    ALL_MEASURES,
    code="cod_trn",
    largest_first="vlr_original",
)
BY_PRODUCT = KpiReport(
    "metricas_por_producto",
    "producto",
    (*CORE_MEASURES, "ticket_promedio"),
    code="cod_apli_prod",
    largest_first="vlr_original",
)
BY_AMOUNT_BAND = KpiReport("metricas_por_rango_monto", "rango_monto", CORE_MEASURES)
BY_PERIOD = KpiReport("metricas_por_periodo", "periodo_creacion", CORE_MEASURES)
BY_STATUS = KpiReport(
    "distribucion_estados",
    "estado_pago",
    ("n_cxc", "pct_cxc", *AMOUNT_MEASURES),
    largest_first="n_cxc",
)
REPORTS = (BY_TRANSACTION, BY_PRODUCT, BY_AMOUNT_BAND, BY_PERIOD, BY_STATUS)


def build_combined_reports(receivables: DataFrame) -> DataFrame:
    """Union all standard reports, filling missing measures with null.

    A single scan aggregates by all report keys at once, and the result is rolled up to each report's grain.
    """
    totals = materialize(
        RECOVERY_AGGREGATES.of(
            receivables, [key for report in REPORTS for key in report.keys]
        )
    )
    dfs = (
        report.to_stacked(
            report.from_totals(RECOVERY_AGGREGATES.roll_up(totals, report.keys))
        )
        for report in REPORTS
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
