"""Row numbers and running totals over a whole table or a large group, without a single-partition sort.

Rows are range-partitioned by the sort key and each partition is aggregated independently. Only the partition totals,
about one row per partition, are combined to compute each partition's offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from duebook.operators.lookup import as_lookup_table, join_group_values
from duebook.sources.scratch import materialize

PARTITION_ID = "_slice"


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Repartition into evenly sized, consecutive ranges of `order_by` and add the `PARTITION_ID` column.

    Range boundaries are sampled and differ between executions, so read the result only once or materialize it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        PARTITION_ID, spark_partition_id()
    )


def running_total_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window from the first row of each group to the current row."""
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total and a group total for each of `measures`, a mapping of names to non-null SQL expressions.

    `running_<name>` sums the expression over the row's group up to and including the row, and `total_<name>` over the
    whole group. The expression "1" therefore gives a rank and a count. `order_by` must be unique within a group.
    """
    partitioned = materialize(range_partition(df, [*group_by, *order_by]))
    partition_keys = [PARTITION_ID, *group_by]
    running_window = running_total_window(partition_keys, order_by)
    local_totals = {
        f"_{scope}_{name}": F.sum(expr(sql)).over(window)
        for name, sql in measures.items()
        for scope, window in (
            ("so_far", running_window),
            ("in_slice", _with_unbounded_frame(running_window)),
        )
    }
    join_condition = expr(
        " AND ".join(f"{key} <=> _slice_key.{key}" for key in partition_keys)
    )
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), PARTITION_ID
        )
        .withColumns(local_totals)
        .join(
            broadcast(_cross_partition_totals(partitioned, measures, group_by)),
            join_condition,
            "left",
        )
        .selectExpr(
            *df.columns,
            *(
                f"coalesce(_before_{name}, 0) + _so_far_{name} AS running_{name}"
                for name in measures
            ),
            *(
                f"coalesce(_overall_{name}, _in_slice_{name}) AS total_{name}"
                for name in measures
            ),
        )
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a bigint `output_column` that numbers the rows of each group consecutively from 1.

    A row's position in its sorted partition needs no window, so this uses one fewer shuffle than `with_running_totals`.
    """
    sort_keys = [*group_by, *order_by]
    sorted_df = range_partition(df, sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))

    partition_keys = [PARTITION_ID, *group_by]
    stats = indexed.groupBy(*partition_keys).agg(
        expr("count(*) AS _rows"), expr("max(_place) AS _last_place")
    )
    end_offsets = stats.withColumn(
        "_last_number",
        F.sum("_rows").over(running_total_window(group_by, [PARTITION_ID])),
    )
    joined = join_group_values(
        indexed,
        as_lookup_table(end_offsets),
        partition_keys,
        size="_rows",
        row_id="_place",
    )
    return joined.selectExpr(
        *df.columns, f"_last_number - (_last_place - _place) AS {output_column}"
    )


def _cross_partition_totals(
    df: DataFrame, measures: Mapping[str, str], group_by: Sequence[str]
) -> DataFrame:
    """Compute each partition's offset and the group total, for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    window = running_total_window(group_by, [PARTITION_ID])
    sums = df.groupBy(PARTITION_ID, *group_by).agg(
        *(expr(f"sum({sql}) AS _{name}") for name, sql in measures.items())
    )
    return sums.select(
        struct(PARTITION_ID, *group_by).alias("_slice_key"),
        count("*").over(_with_unbounded_frame(window)).alias("_slices"),
        *(
            (F.sum(f"_{name}").over(window) - col(f"_{name}")).alias(f"_before_{name}")
            for name in measures
        ),
        *(
            F.sum(f"_{name}")
            .over(_with_unbounded_frame(window))
            .alias(f"_overall_{name}")
            for name in measures
        ),
    ).filter("_slices > 1")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
