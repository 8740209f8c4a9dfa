"""Reader that loads raw extract files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import MissingInputError
from duebook.operators.ordering import with_row_number
from duebook.sources.files import HadoopPath
from duebook.sources.schemas import EXTRACT_LINES


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the text files at `path`, returning each line with its file name and line number.

    `file_name` is the full path, because daily extracts often share the same name in different folders.
    Large files are still read in splits; lines are numbered by split offset, then by position within the split.
    """
    if not HadoopPath(spark, path).exists():
        raise MissingInputError([path])
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_offset",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    return with_row_number(
        lines, "line_no", ["split_offset", "position"], ["file_name"]
    ).select(*EXTRACT_LINES.names)
