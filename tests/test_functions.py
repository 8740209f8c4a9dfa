"""Tests for rounding, date and banding functions against plain Python reference results."""

import datetime
import itertools
import math
import random
from decimal import Context, Decimal
from fractions import Fraction

import pytest

from duebook.functions import dates
from duebook.functions.bands import AMOUNT_BANDS, DAY_BANDS, PROBABILITY_BANDS, Bands
from duebook.functions.payments import money_estimates
from duebook.functions.rounding import (
    round_statistic,
    rounded_mean,
    rounded_rate,
    rounded_ratio,
    rounded_share,
)
from duebook.session import create_small_dataframe


def round_exact_ratio(
    numerator, denominator, places: int, ties_to_even: bool = False
) -> Fraction | None:
    if numerator is None or not denominator:
        return None
    scaled = Fraction(numerator) / Fraction(denominator) * 10**places
    rounded_half_up = math.floor(abs(scaled) + Fraction(1, 2)) * (
        -1 if scaled < 0 else 1
    )
    return Fraction(round(scaled) if ties_to_even else rounded_half_up, 10**places)


@pytest.fixture(scope="module")
def amounts_around_halves(spark):
    """Return amount pairs of varying magnitude whose ratio is a rounding tie, plus variants offset by one cent."""
    rng = random.Random(1)
    pairs = [(None, 1), (1, None), (1, 0), (0, 0), (10**18 - 1, 1)]
    for places, digits, _ in itertools.product((0, 1, 2, 4), range(13), range(3)):
        factor = rng.randrange(10**digits, 4 * 10**digits)
        tie_numerator = (2 * rng.randrange(10**places) + 1) * factor
        for numerator_offset, denominator_offset, sign in itertools.product(
            (-1, 0, 1), (-1, 0, 1), (-1, 1)
        ):
            pairs.append(
                (
                    sign * (tie_numerator + numerator_offset),
                    rng.choice((-1, 1))
                    * (2 * 10**places * factor + denominator_offset),
                )
            )
    decimal_pairs = [
        tuple(None if cents is None else Decimal(cents).scaleb(-2) for cents in pair)
        for pair in pairs
    ]
    return create_small_dataframe(
        spark, decimal_pairs, "a decimal(18, 2), b decimal(18, 2)"
    )


@pytest.mark.parametrize("ties_to_even", [False, True])
@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_matches_exact_arithmetic(
    amounts_around_halves, places, ties_to_even
):
    df = amounts_around_halves.withColumn(
        "ratio", rounded_ratio("a", "b", places, ties_to_even=ties_to_even)
    )
    for a, b, ratio in df.collect():
        assert ratio == round_exact_ratio(a, b, places, ties_to_even), (a, b)


def test_rounded_rate_matches_exact_arithmetic(amounts_around_halves):
    for a, b, rate in amounts_around_halves.withColumn(
        "rate", rounded_rate("a", "b")
    ).collect():
        assert rate == round_exact_ratio(a, b, 4), (a, b)


def test_rounded_mean_matches_exact_arithmetic(spark):
    counts = [2 * 7**power for power in range(0, 17, 2)]
    ties = [Decimal("0.00005"), Decimal("-0.73125"), Decimal("123456789012.34565")]
    pairs = [(Decimal(1), 0), (None, 1)] + [
        (Context(prec=32).fma(tie, count, Decimal(offset).scaleb(-4)), count)
        for tie, count, offset in itertools.product(ties, counts, (-1, 0, 1))
    ]
    df = create_small_dataframe(
        spark, pairs, "total decimal(32, 4), n bigint"
    ).withColumn("mean", rounded_mean("total", "n"))
    assert [row.mean for row in df.collect()] == [
        round_exact_ratio(*pair, 4) for pair in pairs
    ]


def test_rounded_share_matches_exact_arithmetic(spark):
    counts = [
        (0, 0),
        (1, 32),
        (2, 3),
        (7, 7),
        (10**12, 32 * 10**12),
        (10**12 - 1, 32 * 10**12),
    ]
    df = create_small_dataframe(spark, counts, "part bigint, whole bigint").withColumn(
        "share", rounded_share("part", "whole")
    )
    assert [row.share for row in df.collect()] == [
        round_exact_ratio(*pair, 4) for pair in counts
    ]


def test_round_statistic_detects_ties_despite_floating_point_error(spark):
    df = create_small_dataframe(
        spark, [(0.005000000000000001,), (0.014999999999999998,), (0.0051,)], "x double"
    )
    assert [row[0] for row in df.select(round_statistic("x", 2)).collect()] == [
        0.0,
        0.02,
        0.01,
    ]


def test_money_estimates_round_half_to_even(spark):
    rows = [(Decimal("0.5"), Decimal(balance)) for balance in ("0.01", "0.03", "-0.03")]
    df = create_small_dataframe(
        spark, rows, "prob_pago decimal(5, 4), vlr_pendiente_pago decimal(18, 2)"
    )
    expected = [Decimal("0.00"), Decimal("0.02"), Decimal("-0.02")]
    assert df.select(*money_estimates().values()).collect() == [
        (value, value) for value in expected
    ]


@pytest.mark.parametrize("time_zone", ["UTC", "Pacific/Apia"])
def test_date_from_int_parses_only_valid_dates(spark, settings, time_zone):
    settings({"spark.sql.session.timeZone": time_zone})
    years = (0, 1, 999, 1500, 1582, 1900, 2000, 2011, 2024, 9999, 10000)
    date_parts = list(
        itertools.product(years, range(14), (0, 1, 10, 28, 29, 30, 31, 32))
    )
    df = create_small_dataframe(
        spark, [(y * 10000 + m * 100 + d,) for y, m, d in date_parts], "raw int"
    )
    parsed_df = df.withColumn("day", dates.date_from_int("raw")).select(
        "day", dates.period("day"), dates.weekday("day")
    )

    def build_expected_row(year, month, day):
        try:
            date = datetime.date(year, month, day)
        except ValueError:
            return None, None, None
        return date, date.isoformat()[:7], date.isoweekday() % 7

    assert parsed_df.collect() == [build_expected_row(*ymd) for ymd in date_parts]


@pytest.mark.parametrize(
    ("bands", "values", "numbers"),
    [
        (
            AMOUNT_BANDS,
            ["-5", "999.99", "1000", "4999.99", "5000", "19999.99", "20000", None],
            "11223344",
        ),
        (
            DAY_BANDS,
            ["-1", "30", "31", "60", "61", "90", "91", "180", "181", None],
            "1122334455",
        ),
        (
            PROBABILITY_BANDS,
            ["0", "0.1999", "0.2", "0.4", "0.6", "0.7999", "0.8", None],
            "11234455",
        ),
    ],
)
def test_band_edges(spark, bands, values, numbers):
    df = create_small_dataframe(
        spark, [(value and Decimal(value),) for value in values], "x decimal(18, 4)"
    )
    assert (
        "".join(row[0][0] for row in df.select(bands.label("x")).collect()) == numbers
    )


def test_band_labels_match_report_labels():
    assert AMOUNT_BANDS.labels == (
        "1. BAJO (<1K)",
        "2. MEDIO (1K-5K)",
        "3. ALTO (5K-20K)",
        "4. MUY ALTO (>20K)",
    )
    assert DAY_BANDS.labels == (
        "1. 0-30 dias",
        "2. 31-60 dias",
        "3. 61-90 dias",
        "4. 91-180 dias",
        "5. >180 dias",
    )
    assert PROBABILITY_BANDS.labels == (
        "1. MUY BAJA (<20%)",
        "2. BAJA (20-40%)",
        "3. MEDIA (40-60%)",
        "4. ALTA (60-80%)",
        "5. MUY ALTA (>80%)",
    )


def test_bands_require_increasing_edges():
    with pytest.raises(ValueError, match="increasing edges"):
        Bands(edges=(2, 1), labels=("low", "middle", "high"))


def test_rounded_mean_divides_typical_sums_as_doubles_and_stays_exact(spark):
    rng, pairs = random.Random(2), []
    for digits, _ in itertools.product(range(1, 16), range(100)):
        half_count = rng.randrange(1, 10 ** rng.randint(1, min(digits, 9)))
        tie_numerator = (rng.randrange(10**digits // half_count) | 1) * half_count
        for offset, sign in itertools.product((-1, 0, 1), (-1, 1)):
            pairs.append(
                (Decimal(sign * (tie_numerator + offset)).scaleb(-4), 2 * half_count)
            )
    df = create_small_dataframe(
        spark, pairs, "total decimal(32, 4), n bigint"
    ).withColumn("mean", rounded_mean("total", "n"))
    assert [row.mean for row in df.collect()] == [
        round_exact_ratio(*pair, 4) for pair in pairs
    ]
    assert "as double" in df._jdf.queryExecution().analyzed().toString()
