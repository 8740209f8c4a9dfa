"""Platt scaling: calibrate stored probabilities to observed outcomes with a linear transform of the log-odds."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.operators.monitoring import aggregate_outcomes_by_probability
from duebook.session import create_small_dataframe
from duebook.sources.commit_log import CommitLog

MAX_NEWTON_STEPS = 200
CLIPPED_PROBABILITY_EXPR = "double(least(greatest(prob_pago, 0.0001), 0.9999))"


@dataclass(frozen=True)
class Recalibration:
    """Fitted Platt scaling coefficients. If no fit was possible, both are None and probabilities are unchanged."""

    intercept: float | None
    slope: float | None

    @classmethod
    def of(cls, fit_result: DataFrame) -> Self:
        """Read the coefficients from the output of `recalibrate`."""
        return cls(*fit_result.select("intercept", "slope").first())

    def score(self) -> Column:
        """Return the calibrated, unrounded probability computed from `prob_pago`."""
        if self.slope is None:
            return expr("double(prob_pago) AS score")
        log_odds = f"{self.intercept!r}D + {self.slope!r}D * ln({CLIPPED_PROBABILITY_EXPR} / (1 - {CLIPPED_PROBABILITY_EXPR}))"
        return expr(
            f"if(prob_pago IS NULL, NULL, 1 / (1 + exp(-({log_odds})))) AS score"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically replace the coefficients at `path`."""
        log = CommitLog(spark, path)
        log.commit({"line": asdict(self)}, after=log.latest())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**CommitLog(spark, path).require_latest()["line"])


def recalibrate(scored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row with the maximum-likelihood `intercept` and `slope`, and the Brier score before and after scaling.

    The outcome is whether an open receivable is settled in its later version. Spark aggregates the receivables into
    counts per probability (at most 9,999 values, 0.0001 to 0.9999), which are sufficient statistics for the fit.
    """
    by_probability = aggregate_outcomes_by_probability(scored, feed).groupBy(
        expr(CLIPPED_PROBABILITY_EXPR)
    )
    counts = sorted(
        by_probability.agg(
            expr("sum(n_settled)"), expr("sum(n_cxc - n_settled)")
        ).collect()
    )
    probability, settled, unsettled = np.array(counts, dtype=float).reshape(-1, 3).T
    n_rows = int(settled.sum() + unsettled.sum())

    def brier_score(predicted: np.ndarray) -> float:
        return float(
            (settled @ (1 - predicted) ** 2 + unsettled @ predicted**2) / n_rows
        )

    log_odds = np.log(probability / (1 - probability))
    intercept = slope = brier_after = None
    if _classes_overlap(log_odds[settled > 0], log_odds[unsettled > 0]):
        intercept, slope = _fit_logistic_regression(log_odds, settled, unsettled)
        brier_after = brier_score(_sigmoid(intercept + slope * log_odds))
    return create_small_dataframe(
        scored.sparkSession,
        [
            (
                n_rows,
                intercept,
                slope,
                brier_score(probability) if n_rows else None,
                brier_after,
            )
        ],
        "n_cxc bigint, intercept double, slope double, brier_before double, brier_after double",
    )


def _classes_overlap(positives: np.ndarray, negatives: np.ndarray) -> bool:
    """Return True if no threshold separates the classes, in which case the likelihood has a unique finite maximum."""
    if not (positives.size and negatives.size):
        return False
    return bool(positives.min() < negatives.max() and negatives.min() < positives.max())


def _fit_logistic_regression(
    x: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[float]:
    """Fit the intercept and slope by Newton's method, halving any step that would lower the likelihood."""
    design = np.column_stack([np.ones_like(x), x])
    trials = positives + negatives

    def loss(coefs: np.ndarray) -> float:
        return positives @ np.logaddexp(0, -design @ coefs) + negatives @ np.logaddexp(
            0, design @ coefs
        )

    coefs = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        fitted = _sigmoid(design @ coefs)
        hessian = design.T @ (design * (trials * fitted * (1 - fitted))[:, None])
        step = np.linalg.solve(hessian, design.T @ (positives - trials * fitted))
        while loss(coefs + step) > loss(coefs) * (1 + 1e-12):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-11 * max(1, np.abs(coefs).max()):
            break
    return coefs.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
