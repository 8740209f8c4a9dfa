"""Safe division expressions that round the exact quotient and return null for a null or zero divisor.

Rounding the result of ordinary division causes double rounding, which can be wrong near a tie. Operands are column
names or Spark SQL expressions of an integer or decimal type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, expr, when

from duebook.sources.schemas import RATE, SHARE

# Scale factor for four decimal places. The epsilon biases away from zero by more than the floating-point error.
EPSILON_ADJUSTED_SCALE = 10**4 * (1 + 2**-50)


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_ratio(
    numerator: str, denominator: str, places: int, *, ties_to_even: bool = False
) -> Column:
    """Return the decimal quotient to `places` (at most 4) by long division. Ties round away from zero by default."""
    if not 0 <= places <= 4:
        raise ValueError("places must lie between 0 and 4")
    scaled = f"({numerator}) * {10 ** (places + 1)}BD"
    remainder = f"try_mod({scaled}, {denominator})"
    # Truncate the quotient after one guard digit.
    truncated = f"try_divide({scaled} - {remainder}, {denominator})"
    if not ties_to_even:
        return expr(f"round({truncated} / {10 ** (places + 1)}, {places})")
    # A guard digit of 5 is a tie only if the remainder is zero.
    sticky_digit = f"int(sign({remainder}) * sign({denominator})) * 0.1"
    return expr(
        f"bround(({truncated} + {sticky_digit}) / {10 ** (places + 1)}, {places})"
    )


def rounded_rate(amount: str, base: str) -> Column:
    """Compute `rounded_ratio` to four places for two decimal(18, 2) amounts, optimized for per-row use.

    Spark divides them to 20 decimal places, which is precise enough to avoid false ties for a base below 10^14. For a
    larger base, the quotient is small enough for integer division.
    """
    decimal_division = expr(f"try_divide({amount}, {base})").cast(RATE)
    integer_division = expr(f"({amount} * 100000 div {base}) * 0.00001").cast(RATE)
    return when(expr(f"abs({base}) < {10**14}.00"), decimal_division).otherwise(
        integer_division
    )


def rounded_mean(total: str, count: str) -> Column:
    """Compute `rounded_ratio` to four places for a sum of rates over a row count, optimized for per-row use.

    Sums below 10^10 use double division. The quotient is a tie or too far from a tie for the epsilon to matter.
    """
    scaled = (
        f"double(try_cast({total} AS decimal(14, 4))) * {EPSILON_ADJUSTED_SCALE!r}D"
    )
    quotient = expr(f"bigint(rint(try_divide({scaled}, {count}))) * 0.0001")
    return coalesce(quotient.cast(RATE), rounded_ratio(total, count, 4).cast(RATE))


def rounded_share(count: str, total: str) -> Column:
    """Return the ratio of two row counts, rounded half-up to four decimal places."""
    return expr(
        f"if({total} > 0, ({count}) * 100000L div ({total}), NULL) * 0.00001"
    ).cast(SHARE)


def round_statistic(value: Column | str, places: int) -> Column:
    """Round a computed double half-even, first removing floating-point noise that could mask a tie."""
    return bround(F.round(value, places + 9), places)
