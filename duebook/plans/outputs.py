"""Output paths, readers and writers shared by upstream and downstream jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.sources import schemas
from duebook.sources.csv_files import read_export_version, read_csv, write_csv
from duebook.sources.scratch import write_and_reread
from duebook.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

# Names of the published row-level tables.
WIDE_TABLE = "sabana_cxc"
PREDICTIONS = "predicciones_cxc"
DASHBOARD_DATASET = "dataset_powerbi"

MAX_LOGGED_ROWS = 40


@dataclass(frozen=True)
class Outputs:
    """An output directory containing `tables/`, `exports/`, `reports/`, `charts/`, `quarantine/` and `model/`."""

    spark: SparkSession
    path: str

    @property
    def wide_table(self) -> StoredTable:
        return StoredTable(self.spark, self.table_path(WIDE_TABLE))

    @property
    def model_path(self) -> str:
        return f"{self.path}/model"

    @property
    def recalibration_path(self) -> str:
        return f"{self.path}/recalibration"

    def table_path(self, name: str) -> str:
        return f"{self.path}/tables/{name}"

    def export_path(self, name: str) -> str:
        return f"{self.path}/exports/{name}"

    def export_version(self, name: str) -> str | None:
        """Return a version that changes on each completed write, or None if the export is missing or incomplete."""
        return read_export_version(self.spark, self.export_path(name))

    def report_path(self, name: str) -> str:
        return f"{self.path}/reports/{name}"

    def chart_path(self, name: str) -> str:
        return f"{self.path}/charts/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.path}/quarantine/{name}"

    def read_wide_table(self) -> DataFrame:
        """Read the published wide table, raising `MissingInputError` if it does not exist."""
        return self.wide_table.read().selectExpr(*schemas.WIDE_TABLE.names)

    def write_report(self, name: str, df: DataFrame) -> None:
        """Overwrite a report's CSV and log a preview of its first rows."""
        path = self.report_path(name)
        write_csv(df, path)
        if log.isEnabledFor(logging.INFO):
            preview = (
                read_csv(self.spark, path, df.schema).limit(MAX_LOGGED_ROWS).toPandas()
            )
            log.info("%s\n%s", path, preview.to_string(index=False, max_colwidth=40))

    def write_chart(self, name: str, df: DataFrame) -> None:
        """Overwrite a chart's source CSV."""
        write_csv(df, self.chart_path(name))

    def write_quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a quarantine dataset and return its rows as read back from storage."""
        return write_and_reread(df, self.quarantine_path(name), mode="overwrite")
