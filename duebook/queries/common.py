"""Input loaders and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from duebook.operators.receivables import enrich_receivables
from duebook.operators.risk import with_risk_columns
from duebook.plans.outputs import Outputs
from duebook.sources.inputs import DataFolder
from duebook.sources.scratch import create_work_folder


def load_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger and add the row-level derived columns."""
    return enrich_receivables(DataFolder(spark, data_dir).ledger())


def load_repartitioned_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched ledger partitioned across all cores, for queries with expensive per-row processing."""
    return enrich_receivables(DataFolder(spark, data_dir).spread_ledger())


def load_scored_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load receivables inner-joined to their scores, with recovery and risk estimates and a probability band."""
    inputs = DataFolder(spark, data_dir)
    return with_risk_columns(
        enrich_receivables(inputs.ledger().join(inputs.scores(), "id_cxc"))
    )


def load_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, deduplicate redelivered messages on `feed_seq` and add the row-level derived columns."""
    return enrich_receivables(
        DataFolder(spark, data_dir).feed().dropDuplicates(["feed_seq"])
    )


def create_temporary_outputs(spark: SparkSession) -> Outputs:
    """Create a temporary output directory for files needed only for the lifetime of the application."""
    return Outputs(spark, create_work_folder(spark, "outputs"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns, used internally for exact arithmetic, to double."""
    decimal_columns = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if name in decimal_columns else name
            for name in df.columns
        )
    )
