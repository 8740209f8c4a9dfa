"""Hand-calculated examples that serve as an independent check on both the Spark and SQL implementations."""

from decimal import Decimal

import pyarrow as pa
import pytest

from duebook.errors import ValidationError
from duebook.model.features import model_features
from duebook.operators import evaluation, risk
from duebook.operators.accounts import build_wide_table
from duebook.operators.extracts import (
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from duebook.queries.common import cast_decimals_to_double
from duebook.session import create_small_dataframe
from duebook.sources import schemas
from tests.builders import (
    column,
    make_enriched_receivables,
    make_dataframe,
    make_receivable,
)
from tests.comparison import assert_same_table
from tests.odd_data import VALID_LINE

CUTOFF = (2025, 10, 11)
EDGE_ROWS = [
    make_receivable(
        1,
        "999.99",
        "999.99",
        cutoff=CUTOFF,
        f_creacion=20250911,
        f_ultimo_pago=20251011,
    ),
    make_receivable(
        2, 1000, 250, cutoff=CUTOFF, f_creacion=20250910, f_ultimo_pago=20251011
    ),
    make_receivable(
        3, 5000, 0, cutoff=CUTOFF, f_creacion=20250812, f_ultimo_pago=20250901
    ),
    make_receivable(
        4,
        20000,
        20000,
        cutoff=CUTOFF,
        num_cta=None,
        f_creacion=20250713,
        f_ultimo_pago=20250912,
    ),
    make_receivable(
        5,
        "19999.99",
        "0.01",
        cutoff=CUTOFF,
        num_cta=None,
        f_creacion=20250414,
        f_ultimo_pago=20250714,
    ),
    make_receivable(
        6, 32, 1, cutoff=CUTOFF, num_cta=3, f_creacion=20250413, f_ultimo_pago=20251011
    ),
]


def test_wide_table_at_band_boundaries(spark):
    wide_df = build_wide_table(make_dataframe(spark, EDGE_ROWS))
    assert wide_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.WIDE_TABLE
    ]
    actual = cast_decimals_to_double(wide_df).orderBy("id_cxc").toArrow().to_pydict()
    assert actual["estado_pago"] == [
        "PAGADO",
        "PARCIAL",
        "PENDIENTE",
        "PAGADO",
        "PARCIAL",
        "PARCIAL",
    ]
    assert actual["tasa_recuperacion"] == [1, 0.25, 0, 1, 0, 0.0313]
    assert actual["dias_creacion_a_pago"] == [30, 31, None, 61, 91, 181]
    assert actual["antiguedad_dias"] == [30, 31, 60, 90, 180, 181]
    assert [band[0] for band in actual["rango_monto"]] == list("123431")
    assert [band[0] for band in actual["rango_antiguedad"]] == list("122345")
    assert [band[0] for band in actual["velocidad_pago"]] == list("12S345")
    assert actual["n_cxc_cliente"] == [3, 3, 3, 2, 2, 1]
    assert actual["tasa_recuperacion_cliente"] == [
        0.4167,
        0.4167,
        0.4167,
        0.5,
        0.5,
        0.0313,
    ]
    assert actual["pct_pagadas_cliente"] == [0.3333, 0.3333, 0.3333, 0.5, 0.5, 0]


def test_leave_one_out_features_exclude_current_receivable(spark):
    features_df = cast_decimals_to_double(
        model_features(make_enriched_receivables(spark, EDGE_ROWS))
    )
    assert column(features_df, "pct_pagadas_cliente_loo") == [0, 0.5, 0.5, 0, 1, None]
    assert column(features_df, "tasa_recuperacion_cliente_loo") == [
        0.125,
        0.5,
        0.625,
        0,
        1,
        None,
    ]


def test_wide_table_and_enriched_receivables_produce_same_features(spark):
    wide_features_df = model_features(
        build_wide_table(make_dataframe(spark, EDGE_ROWS))
    )
    assert_same_table(
        wide_features_df, model_features(make_enriched_receivables(spark, EDGE_ROWS))
    )


def test_score_validation_counts_missing_and_null_probabilities(spark):
    scores_df = make_dataframe(
        spark,
        [{"id_cxc": 1, "prob_pago": Decimal("0.5")}, {"id_cxc": 2}],
        schemas.SCORES,
    )
    risk.require_scored(
        risk.build_scored_dataset(make_dataframe(spark, EDGE_ROWS[:1]), scores_df)
    )
    with pytest.raises(ValidationError, match="2 receivables"):
        risk.require_scored(
            risk.build_scored_dataset(make_dataframe(spark, EDGE_ROWS[:3]), scores_df)
        )


def test_metrics_with_tied_scores_at_threshold(spark):
    scored_df = create_small_dataframe(
        spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double"
    )
    assert evaluation.evaluate(scored_df).first() == pytest.approx(
        (2, 2, 0.875, 1, 1, 0, 2, 2 / 3, 1, 0.8, 0.75, 0.13)
    )


@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        (VALID_LINE.replace("FEE", 'a"b').replace("7001", "x"), ("QUOTING", None)),
        (VALID_LINE.replace("40.5", "40,5"), ("FIELD_COUNT", None)),
        (
            VALID_LINE.replace("40.5", "4.055").replace(",15", ",x"),
            ("BAD_NUMBER", "vlr_pagado"),
        ),
        (VALID_LINE.replace("7001", str(2**63)), ("BAD_NUMBER", "num_cta")),
        (VALID_LINE + "\r\r", ("BAD_NUMBER", "day")),
    ],
)
def test_rejected_line_reports_first_parse_error(spark, text, verdict):
    # These lines are synthetic and deliberately malformed.
    lines_df = make_dataframe(
        spark,
        [{"file_name": "a.csv", "line_no": 1, "line_text": text}],
        schemas.EXTRACT_LINES,
    )
    assert get_rejected_lines(parse_lines(lines_df)).collect() == [
        ("a.csv", 1, text, *verdict)
    ]
    assert get_accepted_lines(parse_lines(lines_df)).isEmpty()


@pytest.mark.parametrize(
    "other", [{"x": [1.0, 2.0001]}, {"x": [1.0, None]}, {"x": [1, 2]}, {"x": [1.0]}]
)
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"x": [1.0, 2.0]}), pa.table(other))
