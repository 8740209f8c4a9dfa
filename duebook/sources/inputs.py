"""Readers for the input tables."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.errors import MissingInputError, SchemaError
from duebook.sources import schemas
from duebook.sources.csv_files import read_csv
from duebook.sources.files import HadoopPath
from duebook.sources.stored_table import StoredTable

FORMATS = ("parquet", "orc", "csv", "stored")
MIN_BYTES_PER_TASK = 256 * 1024


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table in one of the `FORMATS` and enforce `schema`, failing if the source or a column is missing."""
    if not HadoopPath(spark, path).exists():
        raise MissingInputError([path])
    if file_format == "csv":
        return read_csv(spark, path, schema)
    if file_format == "stored":
        return conform_to_schema(StoredTable(spark, path).read(), schema)
    # Passing the schema to the reader would make Spark silently fill missing columns with nulls.
    return conform_to_schema(spark.read.load(path, format=file_format), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. Raise `SchemaError` if any are missing."""
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SchemaError(f"missing columns: {', '.join(missing_columns)}")
    return df.to(schema)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a plain file scan if it has so few splits that most cores would be idle. Large scans are unchanged.

    Worthwhile before expensive per-row work, such as deriving and writing wide rows, but not before a simple sum.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if 2 * splits > cores:
        return df
    tasks = min(
        cores,
        sum(HadoopPath(spark, unquote(file)).size() for file in df.inputFiles())
        // MIN_BYTES_PER_TASK,
    )
    return df.repartition(tasks, *keys) if tasks > splits else df


@dataclass(frozen=True)
class DataFolder:
    """A folder that contains the input tables as Parquet under their standard names."""

    spark: SparkSession
    path: str

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ar_ledger.parquet"

    @property
    def feed_path(self) -> str:
        return f"{self.path}/ar_feed.parquet"

    def ledger(self) -> DataFrame:
        """Read the ledger of combined daily snapshots."""
        return read_table(self.spark, self.ledger_path, schemas.LEDGER)

    def spread_ledger(self) -> DataFrame:
        """Read the ledger, repartitioning it for parallelism if it is small."""
        return repartition_small_scan(self.ledger(), "id_cxc")

    def feed(self) -> DataFrame:
        """Read the change feed. Each message is a full new version of one receivable and may be redelivered."""
        return read_table(self.spark, self.feed_path, schemas.FEED)

    def extract_lines(self) -> DataFrame:
        """Read the raw CSV extracts, one row per line."""
        return read_table(
            self.spark, f"{self.path}/ar_extract_lines.parquet", schemas.EXTRACT_LINES
        )

    def scores(self) -> DataFrame:
        """Read the stored payment probabilities, at most one per receivable."""
        return read_table(
            self.spark, f"{self.path}/ar_prior_scores.parquet", schemas.SCORES
        )

    def trial_scores(self) -> DataFrame:
        """Read the out-of-sample scores of a model trial, by model and fold."""
        return read_table(
            self.spark, f"{self.path}/ar_trial_scores.parquet", schemas.TRIAL_SCORES
        )
