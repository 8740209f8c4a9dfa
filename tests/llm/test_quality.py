import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.arrays import sigmoid
from duebook.llm.boosted_trees import BoostingTrainer
from duebook.llm.quality import (
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from duebook.llm.tables import CorpusFolder
from tests.llm.corpus import generate_text, table

LABEL_SCHEMA = "doc_id long, label int"


def test_document_statistics_match_hand_computed_values():
    stats = {
        name: values.tolist()
        for name, values in compute_document_statistics(
            ["Go 2 go.\nGo 2 go.\n$$", ""]
        ).items()
    }
    assert all(values[1] == 0 for values in stats.values())
    expected = {
        "n_words": 7,
        "upper_share": 2 / 20,
        "digit_share": 2 / 20,
        "symbol_share": 2 / 20,
        "space_share": 6 / 20,
        "mean_word_length": 2,
        "repeated_word_share": 3 / 7,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)


def test_trees_learn_interaction_and_vectorized_traversal_matches_recursive():
    features = np.random.default_rng(1).normal(size=(3000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    model = BoostingTrainer().fit(features[:2000], labels[:2000].astype(float))
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse_tree(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 15:
            return model.leaves[tree, node - 15]
        return traverse_tree(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    expected_logits = [
        model.base_logit + sum(traverse_tree(tree, row) for tree in range(80))
        for row in features[:20]
    ]
    assert model.probabilities(features[:20]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_held_out_accuracy(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out_rows = (
        scores_df.join(CorpusFolder(spark, medium_dir).labels(), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97


def test_handles_edge_case_rows_and_labels(spark):
    # The spam text is synthetic.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 40)
                if doc_id % 2
                else "BUY!! NOW!! $$$ " * (5 + doc_id)
            ),
        )
        for doc_id in range(40)
    ]
    rows += [
        (1, generate_text(1, 40)),
        (None, generate_text(9, 40)),
        (50, None),
        (51, ""),
        (52, generate_text(1, 200_000)),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (None, 0),
        (50, None),
        (51, 7),
        (99, 0),
    ]
    docs = table(
        spark,
        [(*row, "old", 3) for row in rows],
        "doc_id long, text string, score string, label int",
    )
    model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    scored_rows = with_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.label == 3 for row in scored_rows
    )
    assert scores[50] == scores[51] and scores[None] == scores[9]
    high_quality_rows = drop_low_quality(docs.filter("doc_id < 40"), model).collect()
    assert (
        sorted(row.doc_id for row in high_quality_rows) == [1, *range(1, 40, 2)]
        and high_quality_rows[0].score == "old"
    )


def test_accepts_all_documents_without_training_labels(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert with_quality(
        table(spark, [(1, "any")]), model
    ).first().score == pytest.approx(0.8)
    assert with_quality(table(spark, []), model).count() == 0
