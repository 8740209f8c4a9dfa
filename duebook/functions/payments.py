"""Column expressions derived from a receivable's billed, paid and outstanding amounts and its payment probability."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from duebook.functions.rounding import rounded_rate

# Payment status values used in all outputs.
PAID = "PAGADO"
PART_PAID = "PARCIAL"
UNPAID = "PENDIENTE"
STATUSES = (PAID, PART_PAID, UNPAID)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null, so that it can be summed."""
    return when(condition, 1).otherwise(0)


def is_settled() -> Column:
    """Check whether the outstanding balance is zero or negative (overpaid)."""
    return expr("vlr_pendiente_pago <= 0")


def is_open() -> Column:
    """Check whether the outstanding balance is positive. A null balance is neither open nor settled."""
    return expr("vlr_pendiente_pago > 0")


def has_payment() -> Column:
    """Check whether the paid amount is positive."""
    return expr("vlr_pagado > 0")


def payment_status() -> Column:
    """Classify a receivable as paid, partially paid or unpaid. The result is never null."""
    return when(is_settled(), PAID).when(has_payment(), PART_PAID).otherwise(UNPAID)


def recovery_rate() -> Column:
    """Return the paid-to-billed ratio to four decimal places. It is not clipped, so audits can detect outliers."""
    # Most receivables are paid exactly in full, so skip the division for those.
    is_paid_in_full = expr("vlr_pagado = vlr_original AND vlr_original != 0")
    return when(is_paid_in_full, 1).otherwise(
        rounded_rate("vlr_pagado", "vlr_original")
    )


def money_estimates() -> dict[str, Column]:
    """Split the balance by `prob_pago` into expected recovery and value at risk, rounded half-even to cents."""
    return {
        "valor_esperado_recuperar": expr(
            "cast(bround(prob_pago * vlr_pendiente_pago, 2) AS decimal(20, 2))"
        ),
        "valor_en_riesgo": expr(
            "cast(bround((1 - prob_pago) * vlr_pendiente_pago, 2) AS decimal(20, 2))"
        ),
    }
