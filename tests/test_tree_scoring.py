"""Tests for batch scoring with tree models."""

from pyspark.sql.functions import expr

from duebook.model.tree_scoring import TreeScorer


def test_features_are_passed_to_scorer_as_single_array(spark):
    tree = [(2, 0.25), (6, 0.5), (7, 1.0)], [(3, 1), (1, 0)]
    scorer = TreeScorer(
        [("amount", False, 1.5), ("kind", True, 1)], [tree], boosted=False
    )
    scored_df = spark.range(4).select(
        scorer.column(spark, {"amount": expr("double(id)"), "kind": expr("id % 2")})
    )
    assert [score for (score,) in scored_df.collect()] == [0.25, 0.25, 0.5, 1.0]
    assert (
        "probability(array("
        in scored_df._jdf.queryExecution().executedPlan().toString()
    )
