from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from duebook.llm.arrays import mix_hash
from duebook.llm.dart_minhash import dart_min_hash
from duebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    connected_components,
    replace_words,
    generate_text,
    table,
    words,
)


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    def count_shingles(text: str | None) -> Counter:
        tokens = (text or "").lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    def is_near_duplicate(left: Counter, right: Counter) -> bool:
        intersection_size = (
            min(left, right, key=len) & max(right, left, key=len)
        ).total()
        return 5 * intersection_size >= 4 * (
            left.total() + right.total() - intersection_size
        )

    shingles_by_id = {doc_id: count_shingles(text) for doc_id, text in rows}
    return connected_components(
        shingles_by_id,
        (
            pair
            for pair in combinations(shingles_by_id, 2)
            if is_near_duplicate(*map(shingles_by_id.get, pair))
        ),
    )


def collect_duplicate_clusters(
    spark, rows: list[tuple], config: SimilarityConfig = SimilarityConfig()
) -> dict[int, int]:
    assignments = cluster_near_duplicates(table(spark, rows), config).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in assignments)
    return {row.doc_id: row.class_id for row in assignments}


@pytest.mark.parametrize("scale", [0.01, 1, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    weights = np.random.default_rng(1).exponential(scale, (2, 40))
    signatures = dart_min_hash(
        np.arange(2).repeat(40),
        np.tile(mix_hash(np.arange(40)), 2),
        weights.ravel(),
        2,
        4000,
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_sketch_is_independent_of_batching():
    texts = ["", "one", generate_text(1, 40), generate_text(2, 3000), "la " * 500]
    assert SimilarityConfig().sketch(texts).to_pylist() == [
        SimilarityConfig().sketch([text])[0].as_py() for text in texts
    ]


def test_clusters_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("duebook.llm.near_duplicates.BLOCK_WEIGHT", 4000)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 100)
    long_text = generate_text(3, 80_000)
    rows = [
        (doc_id, replace_words(base_text, 2 + doc_id % 3, doc_id))
        for doc_id in range(100, 160)
    ]
    rows += [
        (doc_id, f"{passage} {generate_text(doc_id, 5 + doc_id % 40)}")
        for doc_id in range(200, 260)
    ]
    rows += [(doc_id, generate_text(4, 50)) for doc_id in range(1000, 1250)]
    rows += [
        (doc_id, " ".join(words(5, 400)[8 * doc_id : 8 * doc_id + 100]))
        for doc_id in range(20, 32)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two others"),
    ]
    rows += [(7, long_text), (-8, replace_words(long_text, 500, 8))]
    assert collect_duplicate_clusters(spark, rows) == brute_force_clusters(rows)


def test_compares_bucket_members_that_differ_from_first_member(spark):
    shared_prefix = generate_text(1, 400)
    rows = [
        (1, f"{shared_prefix} {generate_text(2, 130)}"),
        (2, f"{shared_prefix} end"),
        (3, f"{shared_prefix} close"),
    ]
    # Sharing 40 of 50 shingles meets the threshold exactly; 40 of 51 falls below it.
    rows += [
        (4, generate_text(3, 44)),
        (5, generate_text(3, 54)),
        (6, generate_text(4, 44)),
        (7, generate_text(4, 55)),
    ]
    assert collect_duplicate_clusters(
        spark, rows, SimilarityConfig(bands=3, band_size=1)
    ) == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7}


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text, "a"),
        (2, text, "a"),
        (3, replace_words(text, 1, 1), "b"),
        (None, text, "c"),
        (4, None, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, rank string")
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        [rows[0], rows[3], rows[4]]
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
