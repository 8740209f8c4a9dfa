"""Fixed business bands for binning amounts, days and probabilities."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled ranges. Nulls and values beyond the last edge get the last label."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    edge_in_lower_band: bool = False

    def __post_init__(self):
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "bands need increasing edges and one more label than edges"
            )

    def label(self, column: str) -> Column:
        """Return the band label for each value of `column`."""
        operator = "<=" if self.edge_in_lower_band else "<"
        *lower_labels, top_label = self.labels
        branches = (
            f"WHEN {column} {operator} {edge} THEN {label!r}"
            for edge, label in zip(self.edges, lower_labels)
        )
        return expr(f"CASE {' '.join(branches)} ELSE {top_label!r} END")


# Reports and dashboards depend on these edges and labels. The numeric prefix makes labels sort in band order.
AMOUNT_BANDS = Bands(
    edges=(1000, 5000, 20000),
    labels=(
        "1. BAJO (<1K)",
        "2. MEDIO (1K-5K)",
        "3. ALTO (5K-20K)",
        "4. MUY ALTO (>20K)",
    ),
)
DAY_BANDS = Bands(
    edges=(30, 60, 90, 180),
    labels=(
        "1. 0-30 dias",
        "2. 31-60 dias",
        "3. 61-90 dias",
        "4. 91-180 dias",
        "5. >180 dias",
    ),
    edge_in_lower_band=True,
)
PROBABILITY_BANDS = Bands(
    edges=(0.2, 0.4, 0.6, 0.8),
    labels=(
        "1. MUY BAJA (<20%)",
        "2. BAJA (20-40%)",
        "3. MEDIA (40-60%)",
        "4. ALTA (60-80%)",
        "5. MUY ALTA (>80%)",
    ),
)
NO_PAYMENT_LABEL = "SIN PAGO"
