import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.language_id import fit_language_model, with_language
from duebook.llm.subword_softmax import Letters
from duebook.llm.tables import CorpusFolder
from tests.llm.corpus import collect_by_id, generate_text, table

# Synthetic languages. The first two share most of their syllables, so that short texts are ambiguous.
VOCABULARY_BY_LANGUAGE = {
    "aa": "ba ko ri mu te sa".split(),
    "bb": "ba ko ri mu zé vö".split(),
    "cc": "ми ра то 語 本".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 400 + ["bb"] * 400 + ["cc"] * 3
    rows = [
        (doc_id, generate_text(doc_id, 60, VOCABULARY_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_case_rows = [rows[0], (None, None, "dd"), (1, "123", "ee"), (2, "ba ko", None)]
    return fit_language_model(
        table(spark, rows + edge_case_rows, DOCUMENT_SCHEMA), max_rows=600
    )


def test_subwords_do_not_cross_word_or_text_boundaries():
    letters = Letters.of(["Ab, c", "42", "ab"])
    assert letters.points.tolist() == [0, 97, 98, 0, 99, 0, 0, 97, 98, 0]
    subwords = letters.subwords()
    assert (subwords != 0).sum(axis=0).tolist() == [4, 3, 2, 3, 2, 1, 4, 3, 2, 1]
    assert (subwords[:, :3] == subwords[:, 6:9]).all()


def test_scores_are_calibrated_and_accepted_predictions_meet_target_precision(model):
    labels = ["aa", "bb"] * 1500
    predictions = model.predict(
        [
            generate_text(5000 + i, 1 + i % 5, VOCABULARY_BY_LANGUAGE[lang])
            for i, lang in enumerate(labels)
        ]
    ).to_pylist()
    correct = np.array(
        [
            row["lang_pred"] == lang
            for row, lang in zip(predictions, labels, strict=True)
        ]
    )
    rejected = np.array([row["rejected"] for row in predictions])
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        correct.mean(), abs=0.04
    )
    assert correct[~rejected].mean() >= 0.97 and correct[rejected].mean() < 0.8


def test_handles_edge_case_rows(spark, model):
    rare_language_text = generate_text(1, 9, VOCABULARY_BY_LANGUAGE["cc"])
    long_text = f"{generate_text(1, 500, VOCABULARY_BY_LANGUAGE['aa'])} {generate_text(1, 90_000, VOCABULARY_BY_LANGUAGE['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \N{COMBINING ACUTE ACCENT}²"),
        (None, rare_language_text),
        (5, long_text),
        (5, long_text),
    ]
    docs = table(
        spark, [(*row, "old") for row in rows], "doc_id long, text string, score string"
    )
    predictions_df = with_language(docs, model)
    rows_by_id = collect_by_id(predictions_df)
    assert model.languages == ["aa", "bb", "cc"] and predictions_df.count() == len(rows)
    assert {
        (
            rows_by_id[doc_id].lang_pred,
            rows_by_id[doc_id].score,
            rows_by_id[doc_id].rejected,
        )
        for doc_id in (1, 2, 3)
    } == {("und", 0.0, True)}
    assert (rows_by_id[None].lang_pred, rows_by_id[5].lang_pred) == ("cc", "bb")


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = fit_language_model(table(spark, [], DOCUMENT_SCHEMA))
    assert (
        with_language(table(spark, [(1, "any")]), untrained_model).first().lang_pred
        == "und"
    )
    assert with_language(table(spark, []), untrained_model).count() == 0


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.languages(spark, medium_dir).join(
        CorpusFolder(spark, medium_dir).documents(), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )
