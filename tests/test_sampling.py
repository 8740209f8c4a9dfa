"""Tests for holdout splitting, fold assignment and out-of-fold target encoding."""

import math

import pandas as pd
import pytest

from duebook.model import sampling
from duebook.queries import modelling
from tests.builders import make_receivable, write_data_folder


def assert_balanced_folds(folds_pdf: pd.DataFrame) -> None:
    for _, stratum in folds_pdf.groupby("pagado_total"):
        fold_sizes = stratum.fold.value_counts().reindex(range(1, 6), fill_value=0)
        assert fold_sizes.sum() == len(stratum)
        assert fold_sizes.max() - fold_sizes.min() <= 1


@pytest.mark.parametrize(
    ("unpaid", "paid"), [(0, 0), (0, 1), (1, 1), (3, 4), (11, 0), (2501, 7502)]
)
def test_holdout_and_fold_sizes_are_exact(spark, as_if_large, unpaid, paid):
    df = spark.range(unpaid + paid).selectExpr(
        "id AS id_cxc", f"int(id >= {unpaid}) AS pagado_total"
    )
    folds_pdf = df.withColumn("fold", sampling.assign_holdout_and_folds(df)).toPandas()
    holdout_pdf = folds_pdf[folds_pdf.fold == 0]
    assert len(holdout_pdf) == math.ceil(len(folds_pdf) / 5)
    assert (
        abs(holdout_pdf.pagado_total.sum() * len(folds_pdf) - len(holdout_pdf) * paid)
        <= len(folds_pdf) / 2
    )
    assert_balanced_folds(folds_pdf[folds_pdf.fold > 0])


def test_folds_depend_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS id_cxc", "int(id % 4 > 0) AS pagado_total")

    def collect_folds(input_df, seed=sampling.SEED) -> pd.Series:
        folds_df = input_df.withColumn(
            "fold", sampling.assign_holdout_and_folds(input_df, seed=seed)
        )
        return folds_df.toPandas().set_index("id_cxc").fold.sort_index()

    baseline = collect_folds(df)
    assert baseline.equals(
        collect_folds(df.orderBy("id_cxc", ascending=False).repartition(13))
    )
    assert (baseline == collect_folds(df, seed=1)).mean() < 0.25
    assert abs(baseline.corr(baseline.index.to_series())) < 0.05


def test_holdout_is_fold_zero_and_uncorrelated_with_encoding_folds(spark, small_dir):
    split_pdf, folds_pdf, encoding_pdf = (
        query(spark, small_dir).toPandas().set_index("id_cxc").sort_index()
        for query in (
            modelling.stratified_split,
            modelling.stratified_folds,
            modelling.target_encode_crossfit,
        )
    )
    assert split_pdf.in_holdout.equals(folds_pdf.fold == 0)
    assert abs(folds_pdf.fold.corr(encoding_pdf.fold)) < 0.1


def test_out_of_fold_encoding_matches_refitting_on_other_folds(
    spark, odd_dir, as_if_large
):
    encoded_df = modelling.target_encode_crossfit(spark, odd_dir)
    assert_balanced_folds(encoded_df.toPandas())
    rows = encoded_df.collect()
    for row in rows:
        training_rows = [other for other in rows if other.fold != row.fold]
        prior = sum(other.pagado_total for other in training_rows) / len(training_rows)
        labels = [
            other.pagado_total
            for other in training_rows
            if other.tipo_transaccion == row.tipo_transaccion
        ]
        expected = prior
        if labels:
            category_rate = sum(labels) / len(labels)
            weight = len(labels) * prior * (1 - prior)
            expected += (
                (category_rate - prior)
                * weight
                / (weight + category_rate * (1 - category_rate))
            )
        assert row.encoded == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(("n_rows", "encoded"), [(0, []), (1, [None]), (3, [0.0] * 3)])
def test_out_of_fold_encoding_handles_empty_and_tiny_inputs(
    spark, tmp_path, n_rows, encoded
):
    data_dir = write_data_folder(
        tmp_path, ar_ledger=[make_receivable(i) for i in range(n_rows)]
    )
    assert [
        row.encoded
        for row in modelling.target_encode_crossfit(spark, data_dir).collect()
    ] == encoded
