"""Tests for the number of times each row is hashed during holdout and fold assignment."""

from duebook.model import sampling
from duebook.operators import order_statistics


def make_labelled_df(spark):
    return spark.range(20_000).selectExpr(
        "id AS id_cxc", "int(id % 4 > 0) AS pagado_total"
    )


def count_hashes_in_plan(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(")


def test_counting_pass_hashes_each_row_once(spark, monkeypatch):
    hash_counts = []
    original_count_spans = order_statistics._count_spans

    def count_spans_spy(values, value_range):
        hash_counts.append(count_hashes_in_plan(values))
        return original_count_spans(values, value_range)

    monkeypatch.setattr(order_statistics, "_count_spans", count_spans_spy)
    sampling.assign_holdout_and_folds(make_labelled_df(spark))
    assert hash_counts == [1, 1]


def test_training_filter_hashes_each_row_once(spark):
    df = make_labelled_df(spark)
    training_df = df.filter(sampling.assign_holdout_and_folds(df) != 0)
    assert (count_hashes_in_plan(training_df), training_df.count()) == (1, 16_000)
