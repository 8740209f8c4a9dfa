"""Test report queries on a synthetic portfolio of five receivables against hand-calculated values."""

import datetime
from decimal import Decimal

import pytest

from duebook.operators import evaluation
from duebook.operators.receivables import assign_receivable_ids
from duebook.queries import exposure, ledger, portfolio
from duebook.session import create_small_dataframe
from tests.builders import (
    make_enriched_receivables,
    make_dataframe,
    message,
    make_receivable,
    write_data_folder,
)

LOAN = {"cod_trn": 20, "descri_cod_trn": "LOAN"}
CHEQUE = {"cod_apli_prod": "C", "descri_cod_apli_prod": "CHEQUE"}
LEDGER = [
    make_receivable(
        1, 100, 100, num_cta=1, f_creacion=20231201, f_ultimo_pago=20231211
    ),
    make_receivable(
        2, 2000, 500, num_cta=1, f_creacion=20240201, f_ultimo_pago=20240221, **LOAN
    ),
    make_receivable(
        3, 400, 400, num_cta=2, f_creacion=20240210, f_ultimo_pago=20240213, **CHEQUE
    ),
    # The same debt in two snapshots with different cutoff dates.
    make_receivable(
        4, 20000, 0, num_cta=3, f_creacion=20240220, cutoff=(2024, 2, 25), **LOAN
    ),
    make_receivable(
        5, 20000, 10000, num_cta=3, f_creacion=20240220, f_ultimo_pago=20240227, **LOAN
    ),
]
SCORES = {1: "0.9", 2: "0.6", 3: "0.7", 4: "0.1", 5: "0.15"}
FEED_MESSAGES = [
    message(1, 2, 2000, 2000),
    message(2, 5, 20000, 12000, num_cta=3),
    message(3, 6, 50, 0),
]
LOW = "1. MUY BAJA (<20%)"
HIGH = "4. ALTA (60-80%)"
TOP = "5. MUY ALTA (>80%)"
KPI_COLUMNS = (
    "n_cxc vlr_original vlr_pagado vlr_pendiente pct_recuperacion_valor pct_cxc_pagadas"
)
RISK_COLUMNS = "n_open saldo esperado en_riesgo pct_en_riesgo prob_ponderada"
LOW_RISK = (2, 30000, 3500, 26500, 265 / 3, 35 / 300)
HIGH_RISK = (1, 1500, 900, 600, 40, 0.6)
EXPECTED_RISK_TOTALS = (3, 31500, 4400, 27100, 27100 / 315, 44 / 315)

# Each case is (query, row filter, selected columns, expected rows in sorted order).
CASES = [
    (
        portfolio.kpi_by_transaction,
        "true",
        f"tipo_transaccion {KPI_COLUMNS} ticket_promedio dias_promedio_pago",
        [
            ("FEE", 2, 500, 500, 0, 100, 100, 250, 6.5),
            ("LOAN", 3, 42000, 10500, 31500, 25, 0, 14000, 13.5),
        ],
    ),
    (
        portfolio.kpi_by_product,
        "true",
        f"producto {KPI_COLUMNS} ticket_promedio",
        [
            ("CHEQUE", 1, 400, 400, 0, 100, 100, 400),
            ("LIBRETA", 4, 42100, 10600, 31500, 25.18, 25, 10525),
        ],
    ),
    (
        portfolio.kpi_by_amount_band,
        "true",
        "rango_monto n_cxc pct_recuperacion_valor",
        [
            ("1. BAJO (<1K)", 2, 100),
            ("2. MEDIO (1K-5K)", 1, 25),
            ("4. MUY ALTO (>20K)", 2, 25),
        ],
    ),
    (
        portfolio.kpi_by_period,
        "true",
        f"periodo_creacion {KPI_COLUMNS}",
        [
            ("2023-12", 1, 100, 100, 0, 100, 100),
            ("2024-02", 4, 42400, 10900, 31500, 25.71, 25),
        ],
    ),
    (
        portfolio.calendar_table,
        "fecha NOT BETWEEN '2023-12-02' AND '2024-02-28'",
        "anio mes periodo dia_semana",
        [(2023, 12, "2023-12", 5), (2024, 2, "2024-02", 4), (2024, 3, "2024-03", 5)],
    ),
    (
        portfolio.calendar_trends,
        "true",
        "periodo n_cxc saldo pct_recuperado",
        [
            ("2023-12", 1, 0, 100),
            ("2024-01", 0, 0, None),
            ("2024-02", 4, 31500, 10900 / 424),
            ("2024-03", 0, 0, None),
        ],
    ),
    (
        portfolio.portfolio_measures,
        "rolled_up = 15 OR rolled_up = 13 AND estado_pago = 'PARCIAL'",
        f"rolled_up {KPI_COLUMNS} ticket_promedio dias_promedio_pago",
        [
            (13, 2, 22000, 10500, 11500, 47.73, 0, 11000, 13.5),
            (15, 5, 42500, 11000, 31500, 25.88, 40, 8500, 10),
        ],
    ),
    (
        portfolio.product_amount_matrix,
        "true",
        "producto pct_bajo pct_medio pct_alto pct_muy_alto",
        [("CHEQUE", 100, None, None, None), ("LIBRETA", 100, 0, None, 0)],
    ),
    (
        portfolio.payer_segments,
        "true",
        "segment n_accounts pct_accounts n_cxc saldo",
        [
            ("MIXED", 1, 33.33, 2, 1500),
            ("PAYS_ALL", 1, 33.33, 1, 0),
            ("PAYS_ALMOST_NONE", 1, 33.33, 2, 30000),
        ],
    ),
    (
        portfolio.seasonality,
        "dimension = 'mes_creacion' OR bucket = 2",
        "dimension bucket n_cxc pct_cxc_pagadas",
        [
            ("dia_semana_creacion", 2, 2, 0),
            ("mes_creacion", 2, 4, 25),
            ("mes_creacion", 12, 1, 100),
        ],
    ),
    (
        portfolio.partial_recovery,
        "true",
        "n_cxc vlr_pendiente mean_rate pooled_rate",
        [(2, 11500, 0.375, 0.4773)],
    ),
    (
        portfolio.history_at_creation,
        "id_cxc IN (1, 2, 5)",
        "id_cxc n_earlier n_settled settled_share vlr_unsettled",
        [(1, 0, 0, None, 0), (2, 1, 1, 1, 0), (5, 0, 0, None, 0)],
    ),
    (
        portfolio.payment_survival,
        "dimension = 'total'",
        "days n_at_risk n_settled n_open share_unsettled",
        [
            (3, 5, 1, 0, 0.8),
            (5, 4, 0, 1, 0.8),
            (10, 3, 1, 1, 1.6 / 3),
            (29, 1, 0, 1, 1.6 / 3),
        ],
    ),
    (
        portfolio.transaction_process_risk,
        "true",
        "tipo_transaccion n_cxc saldo n_compared n_paid expected_paid paid_ratio",
        [("FEE", 2, 0, 1, 1, 0, None), ("LOAN", 3, 31500, 1, 0, 1, 0)],
    ),
    (
        exposure.large_amount_watchlist,
        "true",
        "id_cxc antiguedad_dias n_cxc_cliente tasa_recuperacion_cliente n_open_cliente saldo_cliente",
        [(4, 5, 2, 0.25, 2, 30000), (5, 10, 2, 0.25, 2, 30000)],
    ),
    (
        exposure.collection_priority,
        "true",
        "priority id_cxc valor_en_riesgo cumulative_share treatment",
        [
            (1, 4, 18000, 180 / 271, "ACTIVE"),
            (2, 5, 8500, 265 / 271, "ACTIVE"),
            (3, 2, 600, 1, "REMINDER"),
        ],
    ),
    (
        exposure.first_default_alerts,
        "true",
        "num_cta id_cxc n_open saldo n_later",
        [(1, 2, 1, 1500, 0), (3, 4, 2, 30000, 0)],
    ),
    (
        exposure.calibration_by_band,
        "true",
        "banda_probabilidad n_cxc mean_prob paid_share brier",
        [
            (LOW, 2, 0.125, 0, 0.01625),
            (HIGH, 2, 0.65, 0.5, 0.225),
            (TOP, 1, 0.9, 1, 0.01),
        ],
    ),
    (
        exposure.score_backtest,
        "true",
        "n_cxc n_settled saldo esperado recuperado auc",
        [(2, 1, 11500, 2400, 3500, 1)],
    ),
    (
        exposure.status_transitions,
        "status_before IN ('NEW', 'PARCIAL')",
        "status_before status_after n_cxc saldo_before saldo_after share",
        [
            ("NEW", "PENDIENTE", 1, 0, 50, 1),
            ("PARCIAL", "PAGADO", 1, 1500, 0, 0.5),
            ("PARCIAL", "PARCIAL", 1, 10000, 8000, 0.5),
        ],
    ),
    (
        exposure.risk_measures,
        "dimension = 'total'",
        RISK_COLUMNS,
        [EXPECTED_RISK_TOTALS],
    ),
    (
        exposure.risk_composition_by_band,
        "true",
        f"banda_probabilidad {RISK_COLUMNS}",
        [(LOW, *LOW_RISK), (HIGH, *HIGH_RISK)],
    ),
    (
        exposure.ageing_report,
        "true",
        f"producto rango_antiguedad {RISK_COLUMNS}",
        [("LIBRETA", "1. 0-30 dias", *EXPECTED_RISK_TOTALS)],
    ),
    (
        ledger.latest_snapshot_debts,
        "num_cta = 3",
        "id_cxc vlr_pendiente_pago first_cutoff last_cutoff n_rows",
        [(5, 10000, datetime.date(2024, 2, 25), datetime.date(2024, 3, 1), 2)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    scores = [
        {"id_cxc": id_cxc, "prob_pago": Decimal(score)}
        for id_cxc, score in SCORES.items()
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("five"),
        ar_ledger=LEDGER,
        ar_prior_scores=scores,
        ar_feed=FEED_MESSAGES,
    )


@pytest.mark.parametrize(
    ("query", "where", "columns", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_report_matches_expected_values(
    spark, data_dir, query, where, columns, expected
):
    rows = sorted(
        map(
            tuple,
            query(spark, data_dir).filter(where).select(columns.split()).collect(),
        )
    )
    assert rows == [pytest.approx(row) for row in expected]


def test_receivable_ids_are_ordered_by_snapshot_and_content(spark):
    receivables_df = assign_receivable_ids(make_dataframe(spark, LEDGER).drop("id_cxc"))
    paid_by_id = dict(receivables_df.select("id_cxc", "vlr_pagado").collect())
    assert paid_by_id == {1: 0, 2: 400, 3: 100, 4: 500, 5: 10000}


def test_roc_curve_and_score_density(spark):
    rows = [("m", 1, 0.9), ("m", 1, 0.5), ("m", 0, 0.5), ("m", 0, 0.2), ("m", 0, 0.1)]
    scores_df = create_small_dataframe(
        spark, rows, "modelo string, label int, score double"
    )
    expected_points = [
        (1, 0.9, 0, 0.5),
        (2, 0.5, 1 / 3, 1),
        (3, 0.2, 2 / 3, 1),
        (4, 0.1, 1, 1),
    ]
    assert sorted(evaluation.compute_roc_curve(scores_df).collect()) == expected_points
    unpaid_df = (
        evaluation.compute_score_density(scores_df, bins=2)
        .filter("label = 0")
        .select("lower_edge", "n_cxc", "density")
    )
    assert sorted(map(tuple, unpaid_df.collect())) == [
        pytest.approx((0.1, 2, 10 / 3)),
        pytest.approx((0.3, 1, 5 / 3)),
    ]
