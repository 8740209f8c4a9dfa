"""A document quality classifier using boosted trees over language-agnostic text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from duebook.llm.arrays import count_distinct
from duebook.llm.boosted_trees import BoostedTrees, BoostingTrainer
from duebook.llm.frames import labelled_sample
from duebook.llm.tasks import apply_text_udf
from duebook.llm.text import CharKind, TextBatch

MIN_QUALITY = 0.7
SENTENCE_ENDS = [ord(char) for char in '.!?"”。！？']


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    trainer: BoostingTrainer = BoostingTrainer(),
    seed: int = 42,
) -> BoostedTrees:
    """Train on a seeded sample of at most `max_rows` documents with `labels` (doc_id, label: 1 for high quality).

    Only features, not texts, are collected to the driver. See `labelled_sample` for label edge cases. If there are no
    labels, every text scores `trainer.prior`, which by default rejects nothing.
    """
    features_col = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(list(_build_feature_matrix(texts))),
        "array<double>",
    )
    sample = labelled_sample(docs, labels, max_rows, seed).select(
        "doc_id", "label", features_col.alias("values")
    )
    table = sample.toArrow().sort_by("doc_id")
    features = (
        table["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(compute_document_statistics([""])))
    )
    return trainer.fit(features, table["label"].to_numpy())


def with_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the probability of high quality, based only on the text. Null text is scored as empty."""
    return docs.withColumn("score", _score(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with their columns unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= min_score)


def compute_document_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by name. Ratios with a zero denominator are 0."""
    batch = TextBatch(texts, fold_case=False)
    words = batch.spaced_words()
    lines = batch.tokens(batch.points != ord("\n"))
    n_chars = np.diff(batch.offsets) - 1
    word_lengths = words.ends - words.starts

    def char_share(mask: np.ndarray) -> np.ndarray:
        mask[batch.offsets[1:] - 1] = False
        return np.add.reduceat(mask, batch.offsets[:-1], dtype=np.int32) / np.maximum(
            n_chars, 1
        )

    def mean(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, batch.size) / np.maximum(
            np.bincount(rows, minlength=batch.size), 1
        )

    def repetition_shares(
        rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fractions of tokens that repeat any earlier token and that repeat the most frequent token."""
        rows, _, counts = count_distinct(rows, hashes)
        n_tokens = np.maximum(np.bincount(rows, counts, batch.size), 1)
        max_repeats = np.zeros(batch.size, counts.dtype)
        np.maximum.at(max_repeats, rows, counts - 1)
        return (
            np.bincount(rows, counts - 1, batch.size) / n_tokens,
            max_repeats / n_tokens,
        )

    mean_length = mean(words.rows, word_lengths)
    repeated_word_share, top_word_share = repetition_shares(words.rows, words.hashes)
    repeated_line_share, top_line_share = repetition_shares(lines.rows, lines.hashes)
    repeated_phrase_share, top_phrase_share = repetition_shares(*words.shingles(3))
    return {
        **{
            f"{kind.name.lower()}_share": char_share(batch.kinds == kind)
            for kind in CharKind
        },
        "doubled_character_share": char_share(batch.points == np.roll(batch.points, 1)),
        "n_words": words.per_row,
        "mean_word_length": mean_length,
        "word_length_deviation": np.sqrt(
            np.maximum(mean(words.rows, word_lengths**2) - mean_length**2, 0)
        ),
        "short_word_share": mean(words.rows, word_lengths <= 3),
        "opens_with_letter_share": mean(
            words.rows, batch.kinds[words.starts] >= CharKind.UPPER
        ),
        "ends_with_letter_share": mean(
            words.rows, batch.kinds[words.ends - 1] >= CharKind.MARK
        ),
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
        "repeated_phrase_share": repeated_phrase_share,
        "top_phrase_share": top_phrase_share,
        "words_per_line": words.per_row / np.maximum(lines.per_row, 1),
        "finished_line_share": mean(
            lines.rows, np.isin(batch.points[lines.ends - 1], SENTENCE_ENDS)
        ),
        "repeated_line_share": repeated_line_share,
        "top_line_share": top_line_share,
    }


def _build_feature_matrix(texts: list[str]) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _score(spark: SparkSession, model: BoostedTrees) -> Column:
    return apply_text_udf(
        spark,
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )
