import random
from itertools import combinations

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.arrays import lengths_to_offsets, sigmoid
from duebook.llm.factorization_machine import (
    FactorizationMachine,
    FactorizationMachineTrainer,
)
from duebook.llm.tables import CorpusFolder
from duebook.llm.toxicity import fit_toxicity_model, hash_terms, with_toxicity
from tests.llm.corpus import generate_text, table

LABEL_SCHEMA = "doc_id long, label int"


def compute_holdout_accuracy(
    trainer: FactorizationMachineTrainer, texts: list[str], labels: np.ndarray
) -> float:
    """Train on the first 1,000 texts and return the accuracy on the rest."""
    rows, terms, values = hash_terms(texts[:1000])
    model = trainer.fit(
        lengths_to_offsets(np.bincount(rows)), terms, values, labels[:1000], seed=1
    )
    return (
        (model.probabilities(*hash_terms(texts[1000:]), len(texts) - 1000) >= 0.5)
        == labels[1000:]
    ).mean()


def test_logit_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        -1.0, np.array([3, 5, 8, 9]), rng.normal(size=4), rng.normal(size=(2, 4))
    )
    values = rng.random(4)
    interaction_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * values[i] * values[j]
        for i, j in combinations(range(4), 2)
    )
    scores = model.probabilities(
        np.zeros(5, int), np.array([3, 5, 8, 9, 4]), np.append(values, 1), 2
    )
    assert scores == pytest.approx(
        sigmoid(np.array([model.weights @ values + interaction_sum - 1, -1]))
    )


def test_learns_interactions_that_linear_weights_cannot_express():
    # Synthetic insults and groups: each insult is toxic with only one of the groups.
    rng = random.Random(1)
    index_pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(1500)]
    texts = [
        f"{('grob', 'snarf', '')[insult]} {generate_text(i, 20)} {('zorks', 'blips', '')[group]}"
        for i, (insult, group) in enumerate(index_pairs)
    ]
    labels = np.array([float(insult == group < 2) for insult, group in index_pairs])
    assert compute_holdout_accuracy(FactorizationMachineTrainer(), texts, labels) > 0.98
    assert (
        compute_holdout_accuracy(
            FactorizationMachineTrainer(factor_l2=1e9), texts, labels
        )
        < 0.9
    )


def test_learns_interactions_without_main_effects():
    # Synthetic insults and groups, each appearing equally often in toxic and non-toxic texts.
    index_pairs = [(i % 2, i // 2 % 2) for i in range(1200)]
    texts = [
        f"{('grob', 'snarf')[insult]} {generate_text(i, 20)} {('zorks', 'blips')[group]}"
        for i, (insult, group) in enumerate(index_pairs)
    ]
    labels = np.array([float(insult == group) for insult, group in index_pairs])
    assert compute_holdout_accuracy(FactorizationMachineTrainer(), texts, labels) > 0.98
    assert (
        compute_holdout_accuracy(
            FactorizationMachineTrainer(max_paired_terms=0), texts, labels
        )
        < 0.7
    )


@pytest.mark.parametrize("toxic_share", [0, 0.1, 0.5, 1])
def test_selects_no_interaction_terms_for_random_labels(toxic_share):
    rows, terms, values = hash_terms(
        [generate_text(i, 10 + i % 200) for i in range(1000)]
    )
    labels = (np.random.default_rng(1).random(1000) < toxic_share).astype(float)
    model_with_pairs, model_without_pairs = (
        FactorizationMachineTrainer(max_paired_terms=term_limit, steps=1).fit(
            lengths_to_offsets(np.bincount(rows)), terms, values, labels, 1
        )
        for term_limit in (1000, 0)
    )
    assert model_with_pairs.terms.tolist() == model_without_pairs.terms.tolist()


def test_generalizes_to_unseen_forms_of_short_stem():
    # "grob" is a synthetic insult with a different suffix in each occurrence.
    texts = [
        generate_text(i, 30) + f" grob{chr(0x4E00 + i)}" * (i % 4 == 0)
        for i in range(1200)
    ]
    assert (
        compute_holdout_accuracy(
            FactorizationMachineTrainer(),
            texts,
            (np.arange(1200) % 4 == 0).astype(float),
        )
        > 0.98
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        CorpusFolder(spark, data_dir).labels(), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").toPandas()
    precision = held_out_pdf.toxic[held_out_pdf.predicted == 1].mean()
    recall = held_out_pdf.predicted[held_out_pdf.toxic == 1].mean()
    assert precision >= 0.95 and recall >= 0.85


def test_handles_edge_case_rows_and_labels(spark):
    # "grob" is a synthetic insult.
    rows = [
        (doc_id, generate_text(doc_id, 30) + " grob grob" * (doc_id % 3 == 0))
        for doc_id in range(90)
    ]
    rows += [
        rows[0],
        (None, "grob grob"),
        (100, None),
        (101, ""),
        (102, generate_text(1, 100_000) + " grob" * 9000),
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)] + [
        (0, 1),
        (None, 1),
        (100, None),
        (101, 0),
    ]
    docs = table(
        spark, [(*row, "old") for row in rows], "doc_id long, text string, score string"
    )
    scored_rows = with_toxicity(
        docs,
        fit_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA), max_terms=3000),
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        *range(0, 90, 3),
        None,
        102,
    }
    assert scores[100] == scores[101]


def test_predicts_prior_without_training_labels(spark):
    model = fit_toxicity_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert with_toxicity(
        table(spark, [(1, "any")]), model
    ).first().score == pytest.approx(0.1)
    assert with_toxicity(table(spark, []), model).count() == 0
