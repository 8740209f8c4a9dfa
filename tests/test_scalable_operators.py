"""Test the joins, rankings and order statistics that replace window functions against brute-force results."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from duebook.operators.lookup import (
    join_group_values,
    semi_join_skewed_keys,
    semi_join_keys,
    anti_join_keys,
)
from duebook.operators.order_statistics import OrderStatisticFinder
from duebook.operators.ordering import with_row_number, with_running_totals
from duebook.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(("key_type", "convert"), [("bigint", int), ("string", str)])
def test_join_group_values_handles_hot_cold_null_and_unmatched_keys(
    spark, key_type, convert
):
    keys = [None] * 40 + [
        convert(key) for key in [0] * 50 + [1] * 30 + [2] * 3 + [3, 4]
    ]
    df = create_small_dataframe(
        spark, list(enumerate(keys)), f"id_cxc bigint, key {key_type}"
    )
    group_sizes = Counter(keys[:-1])
    groups_df = create_small_dataframe(
        spark, list(group_sizes.items()), f"key {key_type}, size bigint"
    )

    joined_df = join_group_values(df, groups_df, ["key"], size="size")

    assert sorted(joined_df.collect()) == [
        (row_id, key, group_sizes.get(key)) for row_id, key in enumerate(keys)
    ]


def test_salted_hot_key_does_not_match_colliding_keys(spark):
    df = spark.range(100, 130).selectExpr("id AS id_cxc", "7L AS key")
    colliding_df = df.selectExpr("id_cxc AS key", "1L AS size", "'decoy' AS name")
    groups_df = colliding_df.union(
        create_small_dataframe(
            spark, [(7, 30, None)], "key bigint, size bigint, name string"
        )
    )
    joined_df = join_group_values(df, groups_df, ["key"], size="size")
    assert joined_df.select("size", "name").collect() == [(30, None)] * 30


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(8000).selectExpr("id AS id_cxc", "if(id % 2 = 0, 0, id) AS key")
    groups_df = df.groupBy("key").agg(expr("count(*) AS size"))
    assert (
        largest_task_share(join_group_values(df, groups_df, ["key"], size="size"))
        < 0.16
    )


@pytest.mark.parametrize("hot_key", [-1, 1], ids=["unknown", "known but rare"])
def test_key_skewed_only_in_incoming_rows_is_distributed_across_partitions(
    spark, hot_key
):
    df = spark.range(8000).selectExpr(
        "id AS id_cxc", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    groups_df = spark.range(8000).selectExpr("id AS key", "1L AS size")
    joined_df = join_group_values(df, groups_df, ["key"])
    assert largest_task_share(joined_df) < 0.16
    expected_count = 8000 if hot_key > 0 else 4000
    assert (
        joined_df.filter("size = 1").count()
        == semi_join_skewed_keys(df, groups_df.select("key")).count()
        == expected_count
    )


@pytest.mark.parametrize(
    "listed", [[1, None, 1], [1, None, 1, 7, 8, 9, 10]], ids=["broadcast", "shuffled"]
)
def test_semi_and_anti_joins_handle_null_and_duplicate_keys(spark, listed):
    df = create_small_dataframe(
        spark, [(0, "a"), (1, "b"), (1, "c"), (None, "d")], "key bigint, name string"
    )
    keys_df = create_small_dataframe(spark, [(key,) for key in listed], "key bigint")
    assert sorted(row.name for row in semi_join_keys(df, keys_df).collect()) == [
        "b",
        "c",
        "d",
    ]
    assert [row.name for row in anti_join_keys(df, keys_df).collect()] == ["a"]


def test_running_totals_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 7, 3), 0) AS grp", "hash(id) % 10 AS amount"
    )
    totals_df = with_running_totals(
        df, [desc("amount"), "id"], {"rows": "1", "amount": "amount"}, ["grp"]
    )
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY grp ORDER BY amount DESC, id)",
        "sum(amount) OVER (PARTITION BY grp ORDER BY amount DESC, id)",
        "count(*) OVER (PARTITION BY grp)",
        "sum(amount) OVER (PARTITION BY grp)",
    )
    assert sorted(totals_df.collect()) == sorted(expected_df.collect())


def test_row_numbers_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 70, 30), 0) AS grp", "hash(id) % 10 AS amount"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY grp ORDER BY amount, id)"
    )
    assert sorted(
        with_row_number(df, "number", ["amount", "id"], ["grp"]).collect()
    ) == sorted(expected_df.collect())


def test_ranking_distributes_skewed_value_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("duebook.operators.lookup.MAX_HOT_KEYS", 8)
    df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 0, id) AS value")
    assert largest_task_share(with_row_number(df, "rank", ["value", "id"])) < 0.2
    assert (
        largest_task_share(with_running_totals(df, ["value", "id"], {"value": "value"}))
        < 0.2
    )


@pytest.mark.parametrize(
    ("value_type", "values"),
    [
        (
            "double",
            [0.0] * 300
            + [random.Random(seed).lognormvariate(0, 8) - 1 for seed in range(500)],
        ),
        (
            "double",
            list(
                itertools.accumulate(
                    range(50), lambda value, _: math.nextafter(value, 2), initial=1.0
                )
            ),
        ),
        ("bigint", [2**62 + offset for offset in range(50)] + [-(2**63), 2**63 - 1]),
    ],
    ids=["ties and a long tail", "neighbouring doubles", "neighbouring huge integers"],
)
def test_order_statistics_match_full_sort(spark, value_type, values):
    rows = [(group, value, group + 1) for value in values for group in (0, 1)]
    finder = OrderStatisticFinder(
        create_small_dataframe(
            spark, rows, f"grp int, value {value_type}, weight bigint"
        ),
        "sign(value)",
    )
    sorted_by_group = {0: sorted(values), 1: sorted(values * 2)}
    positions = {
        group: [0, 1, len(vals) // 3, len(vals) // 2, len(vals) - 1]
        for group, vals in sorted_by_group.items()
    }

    assert finder.at(positions) == {
        group: [vals[i] for i in positions[group]]
        for group, vals in sorted_by_group.items()
    }
    assert finder.whole[1] == (1, min(values), max(values), 2 * len(values))
