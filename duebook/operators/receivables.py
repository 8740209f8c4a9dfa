"""Row-level derived columns and surrogate keys for receivables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    monotonically_increasing_id,
    month,
    when,
    year,
)

from duebook.functions import dates, payments
from duebook.functions.bands import AMOUNT_BANDS, DAY_BANDS, NO_PAYMENT_LABEL
from duebook.operators.ordering import with_row_number
from duebook.sources import schemas
from duebook.sources.scratch import stage_as_parquet


def enrich_receivables(ledger: DataFrame) -> DataFrame:
    """Add dates, payment status, recovery rate, ages, calendar fields and bands to ledger or feed rows.

    Most operators take the result, called `receivables`, or the wide table, which has the same derived columns. This
    is a pure projection, so Spark prunes any columns that downstream operators do not use.
    """
    base_columns = {
        "producto": col("descri_cod_apli_prod"),
        "tipo_transaccion": col("descri_cod_trn"),
        "fecha_creacion": dates.date_from_int("f_creacion"),
        # The source fills in a placeholder payment date when nothing was paid.
        "fecha_ultimo_pago": when(
            payments.has_payment(), dates.date_from_int("f_ultimo_pago")
        ),
        "fecha_corte": dates.cutoff_date(),
        "estado_pago": payments.payment_status(),
        "pagado_total": payments.flag(payments.is_settled()),
        "con_algun_pago": payments.flag(payments.has_payment()),
        "tasa_recuperacion": payments.recovery_rate(),
        "rango_monto": AMOUNT_BANDS.label("vlr_original"),
    }
    date_derived_columns = {
        "dias_creacion_a_pago": datediff("fecha_ultimo_pago", "fecha_creacion"),
        "antiguedad_dias": datediff("fecha_corte", "fecha_creacion"),
        "periodo_creacion": dates.period("fecha_creacion"),
        "anio_creacion": year("fecha_creacion"),
        "mes_creacion": month("fecha_creacion"),
        "dia_semana_creacion": dates.weekday("fecha_creacion"),
    }
    day_band_columns = {
        "rango_antiguedad": DAY_BANDS.label("antiguedad_dias"),
        "velocidad_pago": when(
            isnull("dias_creacion_a_pago"), NO_PAYMENT_LABEL
        ).otherwise(DAY_BANDS.label("dias_creacion_a_pago")),
    }
    return (
        ledger.withColumns(base_columns)
        .withColumns(date_derived_columns)
        .withColumns(day_band_columns)
    )


def assign_receivable_ids(records: DataFrame) -> DataFrame:
    """Build a ledger from source records by assigning surrogate keys from 1, ordered by snapshot and then content.

    Only exact duplicates tie, so the result does not depend on input order or partitioning.
    """
    content_columns = [
        name
        for name in schemas.SOURCE_RECORD.names
        if name not in schemas.SNAPSHOT_COLUMNS
    ]
    # `_arrival` is a tiebreaker that spreads large groups of duplicates across tasks. Stage it to storage because it
    # is non-deterministic: a retried task could generate different values.
    staged = stage_as_parquet(
        records.select(
            *schemas.SOURCE_RECORD.names,
            monotonically_increasing_id().alias("_arrival")
        )
    )
    numbered = with_row_number(
        staged, "id_cxc", [*schemas.SNAPSHOT_COLUMNS, *content_columns, "_arrival"]
    )
    return numbered.select(*schemas.LEDGER.names)
