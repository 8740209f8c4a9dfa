"""Parse raw CSV extract lines into typed records and report why malformed lines are rejected.

Spark's CSV reader silently repairs stray quotes and rounds or trims numbers. Monetary amounts must be exact, so lines
are validated against strict patterns instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField

from duebook.sources.csv_files import BYTE_ORDER_MARK
from duebook.sources.schemas import EXTRACT_LINES, INT, LONG, MONEY, SOURCE_RECORD, TEXT

HEADER = ",".join(SOURCE_RECORD.names)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers keep matching
# time linear and stack depth constant, regardless of line length.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
CENTS_PATTERN = r"(?:\.[0-9]{1,2})?"

# These patterns limit the number of digits, so a matching field cannot overflow its type.
STRICT_FIELD_PATTERNS = {
    TEXT: FIELD_PATTERN,
    INT: "-?[0-9]{1,9}|",
    LONG: "-?[0-9]{1,18}|",
    MONEY: f"-?[0-9]{{1,16}}{CENTS_PATTERN}|",
}
STRICT_RECORD_PATTERN = (
    r"\A"
    + ",".join(
        f"(?:{STRICT_FIELD_PATTERNS[field.dataType]})" for field in SOURCE_RECORD
    )
    + r"\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed source columns, skipping empty lines and headers.

    For invalid lines, `reason` is the first of QUOTING, FIELD_COUNT and BAD_NUMBER that applies, and `bad_column` names
    the leftmost invalid numeric column. A single regex validates nearly all lines; only the rest, flagged `doubtful`,
    are validated field by field.
    """
    without_bom = F.expr(
        f"if(startswith(line_text, '{BYTE_ORDER_MARK}'), substring(line_text, 2), line_text)"
    )
    records = (
        lines.withColumn("record", without_bom)
        .withColumn(
            "record",
            F.expr(
                r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
            ),
        )
        .filter(f"record NOT IN ('', '{HEADER}')")
        .withColumn("doubtful", ~col("record").rlike(STRICT_RECORD_PATTERN))
    )
    # Exploding a one-element array stops Spark from inlining the split into downstream filters once per field.
    split_df = records.withColumn(
        "fields", explode(array(_split_fields(col("record"))))
    )
    field_exprs = {
        field: f"get(fields, {index})" for index, field in enumerate(SOURCE_RECORD)
    }

    field_count_matches = array_size("fields") == len(SOURCE_RECORD)
    bad_columns = array(
        *(
            _column_name_if_invalid(field, expr)
            for field, expr in field_exprs.items()
            if field.dataType != TEXT
        )
    )
    bad_column = when(
        col("doubtful") & field_count_matches, get(array_compact(bad_columns), 0)
    )
    reason = (
        when(isnull("fields"), "QUOTING")
        .when(~field_count_matches, "FIELD_COUNT")
        .when(isnotnull("bad_column"), "BAD_NUMBER")
    )
    casts = {
        field.name: _cast_field(field, expr) for field, expr in field_exprs.items()
    }
    return (
        split_df.withColumns(casts | {"bad_column": bad_column})
        .withColumn("reason", reason)
        .drop("record", "fields")
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid typed records with their source file name and line number."""
    return parsed.filter("reason IS NULL").select(
        "file_name", "line_no", *SOURCE_RECORD.names
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reason, for the sender to fix.

    Filtering on `doubtful` avoids splitting lines that already match the strict pattern.
    """
    return parsed.filter("doubtful AND reason IS NOT NULL").select(
        *EXTRACT_LINES.names, "reason", "bad_column"
    )


def get_changed_lines(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return valid lines whose record differs from the one in `loaded` for the same file and line number.

    The result has the same schema as `get_rejected_lines`.
    """
    record = struct(*SOURCE_RECORD.names)
    existing = loaded.select("file_name", "line_no", record.alias("earlier"))
    changed = (
        parsed.filter("reason IS NULL")
        .join(existing, ["file_name", "line_no"])
        .filter(record != col("earlier"))
    )
    return changed.selectExpr(*EXTRACT_LINES.names, "'CHANGED' AS reason", "bad_column")


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    terminated = concat(record, lit(","))
    quoted_fields = regexp_extract_all(terminated, lit(rf"\G({FIELD_PATTERN}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        terminated.rlike(rf"\A(?:(?:{FIELD_PATTERN}),)*+\z"),
        transform(quoted_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(field: StructField, expr: str) -> Column:
    """Cast `expr` to the field's type, returning null for empty strings and unparseable numbers."""
    return (
        F.expr(f"nullif({expr}, '')")
        if field.dataType == TEXT
        else F.expr(expr).try_cast(field.dataType)
    )


def _column_name_if_invalid(field: StructField, expr: str) -> Column:
    pattern = rf"\A-?[0-9]+{CENTS_PATTERN if field.dataType == MONEY else ''}\z"
    is_valid = f"{expr} RLIKE r'{pattern}' AND try_cast({expr} AS {field.dataType.simpleString()}) IS NOT NULL"
    return when(F.expr(f"{expr} != '' AND NOT ({is_valid})"), field.name)
