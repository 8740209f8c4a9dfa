import random
from collections import Counter

import pytest

import corpus_pipeline
from duebook.llm.frames import materialize
from duebook.llm.quality import with_quality
from duebook.llm.queries import train_quality_model
from duebook.llm.tables import CorpusFolder
from tests.llm.corpus import collect_by_id, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (1, "", "en", None, 0),
    (2, "a" * 300, None, "s", None),
]
EDGE_CASE_ROWS += [
    (3, "a" * 150, "en", "s", 150),
    (4, "twice", "en", "s", 5),
    (4, "twice", "en", "s", 5),
]


def test_each_stage_removes_its_injected_defects(spark, medium_dir):
    corpus = CorpusFolder(spark, medium_dir)
    high_quality_df = (
        corpus.documents()
        .join(corpus.labels(), "doc_id")
        .filter("quality = 1 AND n_chars BETWEEN 2000 AND 6000")
    )

    def shuffle_words(text: str) -> str:
        words = text.split(" ")
        return " ".join(random.Random(1).sample(words, len(words)))

    # Shuffled texts still look high quality but share no passages.
    # The synthetic low-quality text and duplicates are derived from them.
    texts = [
        shuffle_words(row.text) for row in high_quality_df.orderBy("doc_id").take(8)
    ]
    benchmark_text = corpus.benchmark().orderBy("item_id").first().text
    injected_texts = {
        20: texts[0].upper().replace(" ", "!! "),
        21: texts[1],
        22: f"{texts[2]} More.",
        5: f"{texts[5]}\n{texts[3][:600]}",
        6: f"{texts[6]} {benchmark_text}",
    }
    rows = [
        (doc_id, text, None, f"s{doc_id % 2}", len(text), 0.0)
        for doc_id, text in (dict(enumerate(texts)) | injected_texts).items()
    ]
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, score double")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, medium_dir))
        stage_outputs[name] = collect_by_id(docs)
        assert name == "mixing" or docs.dtypes == corpus.documents().dtypes
    assert stage_outputs["quality"].keys() == {*range(8), 21, 22}
    assert stage_outputs["near_duplicates"].keys() == {*range(8)}
    deduplicated_texts = [
        stage_outputs["repeated_passages"][doc_id].text for doc_id in range(8)
    ]
    assert deduplicated_texts == [
        *texts[:5],
        f"{texts[5]}\n",
        injected_texts[6],
        texts[7],
    ]
    assert stage_outputs["repeated_passages"][5].n_chars == len(texts[5]) + 1
    assert stage_outputs["decontamination"].keys() == {0, 1, 2, 3, 4, 5, 7}
    words_per_source = dict(docs.groupBy("source").sum("n_words").collect())
    assert words_per_source["s0"] / words_per_source["s1"] == pytest.approx(
        5 / 2, rel=0.02
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:-1])
def test_intermediate_stages_handle_nulls_and_duplicate_rows(
    spark, small_dir, name, stage
):
    expected = {
        "near_duplicates": EDGE_CASE_ROWS[:-1],
        "repeated_passages": [
            *EDGE_CASE_ROWS[:2],
            (2, "a", None, "s", 1),
            *EDGE_CASE_ROWS[4:],
        ],
        "decontamination": EDGE_CASE_ROWS,
    }
    result = stage(
        spark, table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA), small_dir
    ).collect()
    assert Counter(map(tuple, result)) == Counter(expected[name])


def test_quality_and_mixing_stages_handle_nulls_and_duplicate_rows(spark, small_dir):
    corpus = CorpusFolder(spark, small_dir)
    docs = table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    high_quality_df = (
        with_quality(docs, train_quality_model(corpus))
        .filter("score >= 0.7")
        .drop("score")
    )
    assert Counter(
        corpus_pipeline.keep_good_quality(spark, docs, small_dir).collect()
    ) == Counter(high_quality_df.collect())
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, small_dir).select(
        "doc_id", "text"
    )
    assert sorted(mixed_df.collect()) == [row[:2] for row in EDGE_CASE_ROWS[2:5]]


def test_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        getattr(CorpusFolder(spark, small_dir), name)().limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
