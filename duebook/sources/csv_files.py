"""Readers and writers for CSV that is compatible with spreadsheets and BI tools and round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.errors import MissingInputError
from duebook.sources.files import HadoopPath

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# RFC 4180 quoting (embedded quotes are doubled, backslashes are literal), with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable. Cap the rows per file to keep each read task small.
ROWS_PER_FILE = 1_000_000

# Written last, so that an aborted write is detected instead of being read as an empty table.
COMPLETION_MARKER = "_export.json"


def write_csv(df: DataFrame, path: str, *, replace: bool = True) -> None:
    """Write a CSV export folder, overwriting any existing export by default.

    Every file starts with a byte-order mark (BOM), so that spreadsheets detect UTF-8, followed by a header. Spark has
    no BOM option, so the BOM is prepended to the first column name.
    """
    first_column = df.columns[0]
    bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    writer = bom_df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite" if replace else "errorifexists")
    HadoopPath(df.sparkSession, f"{path}/{COMPLETION_MARKER}").create_json(
        {"version": uuid.uuid4().hex}
    )


def read_export_version(spark: SparkSession, path: str) -> str | None:
    """Return the unique version ID of the export at `path`, or None if the last `write_csv` did not complete."""
    marker = HadoopPath(spark, f"{path}/{COMPLETION_MARKER}")
    return marker.read_json()["version"] if marker.exists() else None


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by `write_csv`. Raise `MissingInputError` if it is missing or incomplete."""
    if read_export_version(spark, path) is None:
        raise MissingInputError([path])
    return read_csv(spark, path, schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files from any source with an explicit schema. Empty strings are read as null.

    Raises `MissingInputError` if the folder is empty or still being written. A header or value that does not match the
    schema fails the job that reads it.
    """
    has_files = (
        HadoopPath(spark, path).is_file()
        or HadoopPath(spark, f"{path}/[!_.]*").has_match()
    )
    if not has_files or HadoopPath(spark, f"{path}/_temporary").exists():
        raise MissingInputError([path])
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema)
