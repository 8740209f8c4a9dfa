"""Schemas of the input tables and of the intermediate tables shared between jobs.

Amounts and rates are decimals, so sums are exact and do not depend on how rows are partitioned.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
MONEY = DecimalType(18, 2)
MONEY_ESTIMATE = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(22, 4)
SHARE = DecimalType(5, 4)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new columns."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# One receivable as the source system sends it: product, account, transaction type, the billed, paid and outstanding
# amounts, the creation and last payment dates as YYYYMMDD, and the cut-off date of the snapshot.
SOURCE_RECORD = build_schema(
    cod_apli_prod=TEXT,
    descri_cod_apli_prod=TEXT,
    num_cta=LONG,
    cod_trn=INT,
    descri_cod_trn=TEXT,
    vlr_original=MONEY,
    vlr_pagado=MONEY,
    vlr_pendiente_pago=MONEY,
    f_creacion=INT,
    f_ultimo_pago=INT,
    year=INT,
    month=INT,
    day=INT,
)
AMOUNT_COLUMNS = ("vlr_original", "vlr_pagado", "vlr_pendiente_pago")
SNAPSHOT_COLUMNS = ("year", "month", "day")

RECEIVABLE_ID = StructField("id_cxc", LONG)
LEDGER = build_schema(RECEIVABLE_ID, *SOURCE_RECORD)
FEED = build_schema(*build_schema(feed_seq=LONG, sent_at=TimestampType()), *LEDGER)
EXTRACT_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
SCORES = build_schema(RECEIVABLE_ID, prob_pago=SHARE)
TRIAL_SCORES = build_schema(RECEIVABLE_ID, modelo=TEXT, fold=INT, score=DoubleType())

# A ledger row with the sequence number of its feed message, which is null for rows from the initial load.
VERSIONED_LEDGER = build_schema(*LEDGER, feed_seq=LONG)
INGESTED_LEDGER = build_schema(
    *build_schema(RECEIVABLE_ID, file_name=TEXT, line_no=LONG), *SOURCE_RECORD
)

WIDE_TABLE = build_schema(
    RECEIVABLE_ID,
    cod_apli_prod=TEXT,
    producto=TEXT,
    num_cta=LONG,
    cod_trn=INT,
    tipo_transaccion=TEXT,
    vlr_original=MONEY,
    vlr_pagado=MONEY,
    vlr_pendiente_pago=MONEY,
    fecha_creacion=DATE,
    fecha_ultimo_pago=DATE,
    fecha_corte=DATE,
    estado_pago=TEXT,
    pagado_total=INT,
    con_algun_pago=INT,
    tasa_recuperacion=RATE,
    dias_creacion_a_pago=INT,
    antiguedad_dias=INT,
    periodo_creacion=TEXT,
    anio_creacion=INT,
    mes_creacion=INT,
    dia_semana_creacion=INT,
    rango_monto=TEXT,
    rango_antiguedad=TEXT,
    velocidad_pago=TEXT,
    n_cxc_cliente=LONG,
    vlr_total_cliente=MONEY_TOTAL,
    tasa_recuperacion_cliente=RATE,
    pct_pagadas_cliente=SHARE,
)

SCORE_COLUMNS = build_schema(
    prob_pago=SHARE,
    valor_esperado_recuperar=MONEY_ESTIMATE,
    valor_en_riesgo=MONEY_ESTIMATE,
)
PREDICTIONS = build_schema(
    RECEIVABLE_ID,
    WIDE_TABLE["estado_pago"],
    WIDE_TABLE["vlr_original"],
    WIDE_TABLE["vlr_pendiente_pago"],
    WIDE_TABLE["producto"],
    WIDE_TABLE["tipo_transaccion"],
    WIDE_TABLE["rango_monto"],
    *SCORE_COLUMNS,
)
SCORED_DATASET = build_schema(*WIDE_TABLE, *SCORE_COLUMNS, banda_probabilidad=TEXT)
