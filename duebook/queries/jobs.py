"""Batch jobs exposed as queries. Each writes to a temporary output directory and returns its main result."""

from pyspark.sql import DataFrame, SparkSession

from duebook.model.classifiers import BOOSTING
from duebook.model.experiment import Experiment
from duebook.model.features import LABEL
from duebook.operators.accounts import build_wide_table
from duebook.plans.dashboard_job import read_dashboard_dataset
from duebook.plans.datasets import Datasets
from duebook.plans.end_to_end_job import run_stages
from duebook.plans.forecast_jobs import forecast_recovery, republish_recalibrated
from duebook.plans.ledger_jobs import ingest_extracts, upsert_ledger
from duebook.plans.model_upkeep_jobs import renew_model, validate_by_account
from duebook.plans.payment_model_job import rescore_portfolio
from duebook.plans.reports import export_exploration, export_kpis
from duebook.plans.wide_table_job import publish_wide_table, refresh_wide_table
from duebook.queries import exposure, ledger, modelling, portfolio
from duebook.queries import sql_parts as sql
from duebook.queries.common import (
    cast_decimals_to_double,
    load_receivables,
    load_repartitioned_receivables,
    create_temporary_outputs,
)
from duebook.sources import schemas
from duebook.sources.csv_files import read_csv_export, write_csv
from duebook.sources.inputs import DataFolder, repartition_small_scan


def wide_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ledger, publish the wide table of valid rows along with all reports, and return the table."""
    return cast_decimals_to_double(
        publish_wide_table(
            DataFolder(spark, data_dir).spread_ledger(), create_temporary_outputs(spark)
        )
    )


WIDE_TABLE_JOB_SQL = f"SELECT * FROM {sql.wide_table_sql(sql.PUBLISHABLE)}"


def wide_table_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table for the full ledger, refresh it from the feed, and return the stored table."""
    inputs = DataFolder(spark, data_dir)
    outputs = create_temporary_outputs(spark)
    outputs.wide_table.replace(build_wide_table(inputs.spread_ledger()))
    return cast_decimals_to_double(refresh_wide_table(inputs.feed(), outputs))


WIDE_TABLE_REFRESH_JOB_SQL = f"SELECT * FROM {sql.wide_table_sql(sql.CURRENT_VERSIONS)}"


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wide table, payment model and dashboard export stages in order, and return the dashboard dataset."""
    outputs = create_temporary_outputs(spark)
    run_stages(DataFolder(spark, data_dir).spread_ledger(), outputs)
    return cast_decimals_to_double(read_dashboard_dataset(outputs))


def monthly_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a GBT model on the ledger, rescore after applying the feed, and return the score changes."""
    inputs = DataFolder(spark, data_dir)
    outputs = create_temporary_outputs(spark)
    experiment = Experiment(load_repartitioned_receivables(spark, data_dir))
    experiment.fit(BOOSTING).save(outputs.model_path)
    rescored_df = rescore_portfolio(
        inputs.spread_ledger(), inputs.feed(), outputs, experiment.rows
    )
    return cast_decimals_to_double(
        rescored_df.select("id_cxc", LABEL, "prob_before", "prob_pago", "movement")
    )


def model_renewal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a GBT model, evaluate it after applying the feed, retrain if needed, and return both scores."""
    inputs = DataFolder(spark, data_dir)
    outputs = create_temporary_outputs(spark)
    experiment = Experiment(load_repartitioned_receivables(spark, data_dir))
    experiment.fit(BOOSTING).save(outputs.model_path)
    return renew_model(
        inputs.spread_ledger(), inputs.feed(), outputs, before=experiment
    )


def account_grouped_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a GBT model with folds grouped by account, and return out-of-fold scores with per-fold AUC."""
    return validate_by_account(
        load_repartitioned_receivables(spark, data_dir), create_temporary_outputs(spark)
    )


def recalibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate stored probabilities on feed outcomes and return new predictions for receivables still open."""
    inputs = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        republish_recalibrated(
            inputs.ledger(),
            inputs.scores(),
            inputs.feed(),
            create_temporary_outputs(spark),
        )
    )


def recovery_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast portfolio recovery from stored scores, from recalibrated scores, and including partial payments."""
    inputs = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        forecast_recovery(
            inputs.ledger(),
            inputs.scores(),
            inputs.feed(),
            create_temporary_outputs(spark),
        )
    )


def kpi_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five KPI reports as sorted CSV and return their union, with rows numbered in file order."""
    return cast_decimals_to_double(
        export_kpis(load_receivables(spark, data_dir), create_temporary_outputs(spark))
    )


KPI_EXPORT_JOB_SQL = f"""
SELECT report,
    (row_number() OVER (
        PARTITION BY report ORDER BY lead_measure DESC NULLS LAST, group_code NULLS FIRST, group_label NULLS FIRST
    ))::INT AS row_no,
    group_code, group_label, n_cxc, vlr_original, vlr_pagado, vlr_pendiente, pct_recuperacion_valor, pct_cxc_pagadas,
    ticket_promedio, dias_promedio_pago, pct_cxc
FROM (
    SELECT *, 'metricas_por_transaccion' AS report, cod_trn::VARCHAR AS group_code, tipo_transaccion AS group_label,
        vlr_original AS lead_measure
    FROM ({portfolio.KPI_BY_TRANSACTION_SQL})
    UNION ALL BY NAME
    SELECT *, 'metricas_por_producto' AS report, cod_apli_prod AS group_code, producto AS group_label,
        vlr_original AS lead_measure
    FROM ({portfolio.KPI_BY_PRODUCT_SQL})
    UNION ALL BY NAME
    SELECT *, 'metricas_por_rango_monto' AS report, rango_monto AS group_label FROM ({portfolio.KPI_BY_AMOUNT_BAND_SQL})
    UNION ALL BY NAME
    SELECT *, 'metricas_por_periodo' AS report, periodo_creacion AS group_label FROM ({portfolio.KPI_BY_PERIOD_SQL})
    UNION ALL BY NAME
    SELECT *, 'distribucion_estados' AS report, estado_pago AS group_label, n_cxc AS lead_measure
    FROM ({portfolio.STATUS_DISTRIBUTION_SQL}))"""


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the exploratory chart data and return recovery by status, amount, month and age."""
    return cast_decimals_to_double(
        export_exploration(
            load_receivables(spark, data_dir), create_temporary_outputs(spark)
        )
    )


EXPLORATION_JOB_SQL = f"""
SELECT * FROM (
    SELECT chart, category, count(*) AS n_cxc, sum(coalesce(billed, 0)) / 100 AS vlr_original,
        sum(coalesce(paid, 0)) / 100 AS vlr_pagado, 100 * avg(pagado_total) AS pct_pagadas,
        100 * sum(coalesce(paid, 0)) / nullif(sum(billed), 0) AS pct_recuperado
    FROM {sql.RECEIVABLES}
    UNPIVOT (category FOR chart IN (estado_pago, rango_monto, periodo_creacion, rango_antiguedad)) GROUP BY ALL)
FULL JOIN (SELECT 'estado_pago' AS chart, unnest(['PAGADO', 'PARCIAL', 'PENDIENTE']) AS category)
USING (chart, category)"""


def extract_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw extracts into a typed ledger with stable ids, partitioned by snapshot, and return it."""
    lines_df = repartition_small_scan(
        DataFolder(spark, data_dir).extract_lines(), "file_name", "line_no"
    )
    return cast_decimals_to_double(
        ingest_extracts(lines_df, create_temporary_outputs(spark))
    )


EXTRACT_INGEST_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS id_cxc, file_name, line_no, {sql.TYPED_FIELDS}
FROM {sql.VALIDATED_LINES} WHERE reason IS NULL"""


def ledger_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, upsert the feed into it, and return the current version of each receivable."""
    inputs = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        upsert_ledger(inputs.ledger(), inputs.feed(), create_temporary_outputs(spark))
    )


LEDGER_UPSERT_JOB_SQL = (
    f"SELECT {sql.LEDGER_COLUMNS}, feed_seq FROM {sql.CURRENT_VERSIONS}"
)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as spreadsheet-friendly CSV and read it back."""
    path = create_temporary_outputs(spark).export_path("ledger")
    write_csv(DataFolder(spark, data_dir).spread_ledger(), path)
    return cast_decimals_to_double(read_csv_export(spark, path, schemas.LEDGER))


CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE (
    nullif(cod_apli_prod, '') AS cod_apli_prod, nullif(descri_cod_apli_prod, '') AS descri_cod_apli_prod,
    nullif(descri_cod_trn, '') AS descri_cod_trn)
FROM ({ledger.LEDGER_SCAN_SQL})"""


def named_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the eleven standard datasets to SQL by name and return their row and column counts."""
    inputs = DataFolder(spark, data_dir)
    return Datasets(inputs.ledger(), inputs.scores()).sizes()


NAMED_DATASETS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {query}))::INT AS n_columns
    FROM ({query})"""
    for name, query in {
        "perfil_general": ledger.PORTFOLIO_PROFILE_SQL,
        "calidad_datos": ledger.QUALITY_AUDIT_SQL,
        "particiones": ledger.SNAPSHOT_COUNTS_SQL,
        "sabana_cxc": ledger.WIDE_TABLE_SQL,
        "metricas_por_transaccion": portfolio.KPI_BY_TRANSACTION_SQL,
        "metricas_por_producto": portfolio.KPI_BY_PRODUCT_SQL,
        "metricas_por_rango_monto": portfolio.KPI_BY_AMOUNT_BAND_SQL,
        "metricas_por_periodo": portfolio.KPI_BY_PERIOD_SQL,
        "distribucion_estados": portfolio.STATUS_DISTRIBUTION_SQL,
        "features_modelo": f"SELECT * EXCLUDE vlr_original_log FROM ({modelling.MODEL_FEATURES_SQL})",
        "dataset_powerbi": exposure.SCORED_DATASET_SQL,
    }.items()
)

# A paid rate below the portfolio average suggests a problem in the collection process for that transaction type.
WEAK_TRANSACTION_TYPES = """
SELECT cod_trn, tipo_transaccion, count(*) AS n_cxc, avg(pagado_total) AS paid_share,
    sum(valor_en_riesgo) FILTER (WHERE vlr_pendiente_pago > 0) AS en_riesgo
FROM dataset_powerbi
GROUP BY cod_trn, tipo_transaccion
HAVING avg(pagado_total) < (SELECT avg(if(vlr_pendiente_pago <= 0, 1, 0)) FROM ar_ledger)"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = WEAK_TRANSACTION_TYPES
) -> DataFrame:
    """Run ad hoc Spark SQL on the ledger and named datasets; by default, list underperforming transaction types."""
    inputs = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        Datasets(inputs.ledger(), inputs.scores()).sql(statement)
    )


WEAK_TRANSACTION_TYPES_SQL = f"""
SELECT cod_trn, tipo_transaccion, count(*) AS n_cxc, avg(pagado_total) AS paid_share,
    sum(at_risk) FILTER (owed > 0) / 100 AS en_riesgo
FROM {sql.SCORED} GROUP BY cod_trn, tipo_transaccion
QUALIFY sum(pagado_total) * sum(count(*)) OVER () < count(*) * sum(sum(pagado_total)) OVER ()"""
