import math

import numpy as np
import pytest

from duebook.llm.embedding_duplicates import embedding_duplicates
from duebook.llm.product_quantizer import ProductQuantizer
from tests.llm.corpus import collect_by_id, connected_components, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def count_neighbors(vectors: np.ndarray) -> np.ndarray:
    vectors = l2_normalize(vectors)
    return np.concatenate(
        [
            (batch @ vectors.T >= 0.9).sum(axis=1) - 1
            for batch in np.array_split(vectors, 40)
        ]
    )


def collect_embedding_duplicates(spark, vectors: np.ndarray) -> list:
    return sorted(
        embedding_duplicates(
            table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
        ).collect()
    )


def test_lookup_table_distances_match_distances_to_decoded_vectors():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(600, 16))).astype(np.float32)
    quantizer = ProductQuantizer.fit(vectors, 3, 2, rng)
    codes, errors = quantizer.encode(vectors, np.full(600, 2))
    decoded = quantizer.centroids[2] + np.hstack(
        [quantizer.codebooks[subspace][codes[:, subspace]] for subspace in range(2)]
    )
    distances = quantizer.distances(vectors, 2, codes)
    assert distances == pytest.approx(
        np.linalg.norm(decoded[:, None] - vectors, axis=2), abs=1e-3
    )
    assert distances.diagonal() == pytest.approx(errors, abs=1e-3)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    above_threshold = make_vectors_at_cosine(vectors[:500], 0.900001, rng)
    below_threshold = make_vectors_at_cosine(vectors[500:900], 0.899999, rng)
    vectors = np.vstack([vectors, above_threshold, below_threshold])
    n_links = np.array(
        [row.n_links for row in collect_embedding_duplicates(spark, vectors)]
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (n_links <= expected).all() and expected.sum() == 1000
    assert n_links.sum() >= 0.95 * expected.sum()


def test_large_cluster_with_duplicates_matches_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("duebook.llm.embedding_duplicates.TILE_MEMBERS", 20)
    monkeypatch.setattr("duebook.llm.embedding_duplicates.TILE_QUERIES", 60)
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(300, 30)))
    chain = [vectors[5:6]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    cluster = make_vectors_at_cosine(vectors[[0] * 200], 0.99, rng)
    duplicates = vectors[[0] * 3 + [1] * 250]
    vectors = np.vstack([vectors, cluster, duplicates, 7 * vectors[3:4], *chain[1:]])
    adjacency = brute_force_adjacency(vectors)
    rows = collect_embedding_duplicates(spark, vectors)
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert {row.vec_id: row.component_id for row in rows} == connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


@pytest.mark.parametrize("pairwise_cosine", [0.94, 0.87])
def test_cluster_split_across_inverted_lists_keeps_all_links(spark, pairwise_cosine):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.normal(size=(13_334, 64)))
    vectors = np.vstack(
        [
            vectors,
            make_vectors_at_cosine(
                vectors[[0] * 6_666], math.sqrt(pairwise_cosine), rng
            ),
        ]
    )
    n_links = np.array(
        [row.n_links for row in collect_embedding_duplicates(spark, vectors)]
    )
    expected = count_neighbors(vectors)
    assert n_links.sum() == expected.sum()
    assert (n_links == expected).all()


def test_recall_on_dispersed_vectors_without_dense_cores(spark):
    rng = np.random.default_rng(4)
    # Neighbors differ only in the dimensions that determine list assignment, so they land in
    # different inverted lists more often than randomly perturbed neighbors do.
    vectors = np.pad(l2_normalize(rng.normal(size=(8_000, 12))), [(0, 0), (0, 116)])
    n_links = np.array(
        [row.n_links for row in collect_embedding_duplicates(spark, vectors)]
    )
    expected = count_neighbors(vectors)
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.97 * expected.sum()


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (22, [1.0, -1.0]),
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0, 1.0, 0.1]),
    ]
    result = collect_by_id(
        embedding_duplicates(
            table(spark, [(*row, 1) for row in rows], f"{EMBEDDING_SCHEMA}, vector int")
        ),
        "vec_id",
    )
    duplicates = {
        vec_id: (row.n_links, row.component_id)
        for vec_id, row in result.items()
        if row.n_links or not row.kept
    }
    assert len(result) == 17 and duplicates == {
        20: (1, 20),
        21: (1, 20),
        30: (1, 30),
        31: (1, 30),
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_and_single_row_tables(spark, rows):
    assert embedding_duplicates(table(spark, rows, EMBEDDING_SCHEMA)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
