"""A catalog of the standard datasets, for analysts who work in SQL."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from duebook.errors import MissingInputError
from duebook.model.features import model_features
from duebook.operators import kpis, profile, quality, risk
from duebook.operators.accounts import build_wide_table
from duebook.operators.receivables import enrich_receivables
from duebook.plans.outputs import DASHBOARD_DATASET, WIDE_TABLE
from duebook.session import run_concurrently

LEDGER_VIEW = "ar_ledger"
SCORES_VIEW = "ar_prior_scores"


class Datasets:
    """Eleven lazily built datasets over a ledger and its scores. Only the dashboard dataset requires scores."""

    def __init__(self, ledger: DataFrame, scores: DataFrame | None = None):
        self._spark = ledger.sparkSession
        self._ledger = ledger
        self._scores = scores
        receivables = enrich_receivables(ledger)
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "perfil_general": lambda: profile.portfolio_profile(ledger),
            "calidad_datos": lambda: quality.quality_audit(ledger),
            "particiones": lambda: profile.snapshot_counts(ledger),
            WIDE_TABLE: lambda: build_wide_table(ledger),
            **{report.name: partial(report.of, receivables) for report in kpis.REPORTS},
            "features_modelo": lambda: model_features(receivables).drop(
                "vlr_original_log"
            ),
            DASHBOARD_DATASET: lambda: risk.build_scored_dataset(
                ledger, self._required_scores()
            ),
        }

    @property
    def names(self) -> list[str]:
        return sorted(self._builders)

    def get(self, name: str) -> DataFrame:
        """Build the named dataset. An unknown name raises a `KeyError` that lists the valid names."""
        if name not in self._builders:
            raise KeyError(
                f"unknown dataset {name!r}; the datasets are {', '.join(self.names)}"
            )
        return self._builders[name]()

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the ledger, the scores and the named datasets (all by default) as temporary views."""
        self._ledger.createOrReplaceTempView(LEDGER_VIEW)
        if self._scores is not None:
            self._scores.createOrReplaceTempView(SCORES_VIEW)

        def register_view(name: str) -> None:
            self.get(name).createOrReplaceTempView(name)

        run_concurrently(
            self._spark,
            (
                partial(register_view, name)
                for name in (self.names if names is None else names)
            ),
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL, with `parameters` bound to its `:name` markers. Only referenced datasets are built."""
        self.register_views(name for name in self.names if name in statement.lower())
        return self._spark.sql(statement, dict(parameters or {}))

    def sizes(self) -> DataFrame:
        """Register all views and return the row and column counts of each dataset's view."""
        self.register_views()
        views = {name: self._spark.table(name) for name in self.names}
        sizes = (
            view.selectExpr(
                f"'{name}' AS dataset",
                "count(*) AS n_rows",
                f"{len(view.columns)} AS n_columns",
            )
            for name, view in views.items()
        )
        return reduce(DataFrame.union, sizes)

    def _required_scores(self) -> DataFrame:
        if self._scores is None:
            raise MissingInputError(
                [f"scores, which {DASHBOARD_DATASET} is built from"]
            )
        return self._scores
