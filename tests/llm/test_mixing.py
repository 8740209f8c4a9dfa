from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_sources,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.corpus import table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_numbered_words(doc_id: int, count: int) -> str:
    return " \n".join(f"w{doc_id}.{i}" for i in range(count))


def test_sainte_lague_matches_sequential_allocation():
    rng = np.random.default_rng(1)
    for _ in range(40):
        weights, limits, expected = rng.random(6) ** 4, rng.integers(0, 40, 6), [0] * 6
        for total in range(1, min(60, limits.sum())):
            eligible_indices = (i for i in range(6) if expected[i] < limits[i])
            expected[
                max(
                    eligible_indices,
                    key=lambda i: Fraction(weights[i]) / (2 * expected[i] + 1),
                )
            ] += 1
            assert allocate_sainte_lague(weights, total, limits).tolist() == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = compute_capped_targets(
        np.array([10, 100, 890, 0]), np.array([5.0, 2, 1, 5]), 1000, 3
    )
    assert targets.tolist() == [30, 300, 670, 0]


def test_mix_meets_targets_per_shard_and_upsamples_evenly(spark):
    sources = ["big"] * 300 + ["Small"] * 10 + [None] * 40
    docs = table(
        spark,
        [
            (doc_id, make_numbered_words(doc_id, 100 + doc_id), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENT_SCHEMA,
    )
    config = replace(queries.STANDARD_MIX, n_shards=4)
    spans = mix_sources(docs, config).collect()
    assert sorted(map(str, spans)) == sorted(
        map(str, mix_sources(docs.repartition(5), config).collect())
    )
    # "Small" sorts first and is capped at 3 x 4,045 words; the other two split the rest of the 96,075-word budget 2:1.
    for source, target, repeats in (
        ("Small", 12_135, {3}),
        ("big", 55_960, {1}),
        (None, 27_980, {1, 2}),
    ):
        source_spans = [span for span in spans if span.source == source]
        assert (
            set(
                Counter(
                    word for span in source_spans for word in span.text.split()
                ).values()
            )
            == repeats
        )
        assert sum(span.n_words for span in source_spans) == pytest.approx(
            target, rel=0.01
        )
        for shard in range(4):
            assert sum(
                span.n_words for span in source_spans if span.shard == shard
            ) == pytest.approx(target / 4, rel=0.05)
    for span in spans:
        assert span.text.split() == [
            f"w{span.doc_id}.{span.first_word + i}" for i in range(span.n_words)
        ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a\N{NO-BREAK SPACE}b\vc", "x"),
        (None, "a b c", "x"),
        (2, None, "y"),
        (3, " \t", None),
    ]
    rows += [rows[0], (4, make_numbered_words(4, 100_000), "x")]
    docs = table(
        spark,
        [(*row, "?", "?") for row in rows],
        f"{DOCUMENT_SCHEMA}, size string, spans string",
    )
    plan = plan_mix(docs, queries.STANDARD_MIX).collect()
    assert Counter(
        (row.doc_id, row.size, sum(span.n_words for span in row.spans)) for row in plan
    ) == Counter([(1, 2, 2), (None, 3, 3), (2, 0, 0), (3, 0, 0), (4, 100_000, 100_000)])


def test_handles_empty_table_and_rejects_invalid_configs(spark):
    assert (
        mix_sources(table(spark, [], DOCUMENT_SCHEMA), queries.STANDARD_MIX).count()
        == 0
    )
    docs = table(spark, [(1, "a", "x"), (2, "b", "y")], DOCUMENT_SCHEMA)
    with pytest.raises(ValueError, match="max_sources"):
        plan_mix(docs, replace(queries.STANDARD_MIX, max_sources=1))
    with pytest.raises(ValueError, match="weight"):
        plan_mix(docs, MixConfig(lambda sources: [1, -1]))


def test_query_samples_each_source_within_tolerance_of_target(spark, small_dir):
    by_source = queries.source_mix(spark, small_dir).groupBy(
        "source", "source_size", "target"
    )
    for row in by_source.agg({"taken": "sum", "size": "sum"}).collect():
        assert row["sum(size)"] == row.source_size
        assert row["sum(taken)"] == pytest.approx(row.target, rel=0.01)
