"""Language identification with calibrated confidence scores and rejection of low-confidence predictions."""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, length, lit, pmod, xxhash64

from duebook.llm.arrays import lengths_to_offsets
from duebook.llm.frames import bounded_sample, collect_within_budget, materialize
from duebook.llm.subword_softmax import (
    BUCKET_BITS,
    Letters,
    SubwordTrainer,
    mean_pool_subwords,
    softmax,
)
from duebook.llm.tasks import byte_lengths, iter_chunk_slices, apply_text_udf
from duebook.llm.text import decode_texts

UNDETERMINED = "und"
# Snippet lengths in words. Sampled texts are split into snippets so the model also learns to classify short texts.
SNIPPET_WORDS = (1, 1, 2, 3, 5, 8, 13, 21, 34)
CALIBRATION_SHARE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Logits are scaled by `scale` * characters ** `growth`, as mean pooling ignores length."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    min_score: float = np.inf

    def logits(self, texts: Letters) -> np.ndarray:
        # Mean pooling and projection commute, so use the narrower table for the lookup.
        if len(self.languages) < len(self.output):
            return mean_pool_subwords(self._projected, texts.subwords(), texts.offsets)
        return (
            mean_pool_subwords(self.embeddings, texts.subwords(), texts.offsets)
            @ self.output
        )

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return softmax(logits * (self.scale * lengths**self.growth)[:, None])

    def predict(self, texts: list[str]) -> pa.Array:
        letters = Letters.of(texts)
        probabilities = self.probabilities(self.logits(letters), letters.lengths)
        predictions = np.where(
            letters.lengths > 0,
            np.array(self.languages, object)[probabilities.argmax(1)],
            UNDETERMINED,
        )
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, scores, scores < self.min_score],
            ["lang_pred", "score", "rejected"],
        )

    @cached_property
    def _projected(self) -> np.ndarray:
        return self.embeddings @ self.output


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 2_000,
    max_characters: int = 8_000_000,
    precision: float = 0.99,
    trainer: SubwordTrainer = SubwordTrainer(),
    seed: int = 42,
) -> LanguageModel:
    """Fit a `text` to `lang` classifier on a seeded sample of whole texts, capped by `max_rows` and `max_characters`.

    Languages are sampled equally so that rare ones are represented. Rows with a null language or no letters are
    ignored, and texts are deduplicated. A tenth of the sample is held out to calibrate the scores and find the lowest
    score threshold that reaches `precision`. With no usable training data, the model predicts `und` for every text.
    """
    sample = _sample_by_language(
        docs.select(col("lang").cast("string"), "text").dropna(), max_rows, seed
    )
    table = collect_within_budget(sample, length("text"), max_characters, seed)
    chunks = [
        Letters.of(decode_texts(table["text"][rows]))
        for rows in iter_chunk_slices(byte_lengths(table["text"]))
    ]
    if not any(len(chunk.points) for chunk in chunks):
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((2**BUCKET_BITS, 1), np.float32),
            np.zeros((1, 1), np.float32),
        )
    texts = Letters(
        np.hstack([chunk.points for chunk in chunks]),
        lengths_to_offsets(np.hstack([chunk.lengths for chunk in chunks])),
    )

    rng = np.random.default_rng(seed)
    rows, starts, lengths = _split_into_snippets(texts, rng)
    languages, labels = np.unique(
        np.array(table["lang"].to_pylist())[rows], return_inverse=True
    )
    is_holdout = rng.permutation(len(rows)) < int(CALIBRATION_SHARE * len(rows))
    train_snippets = texts.excerpts(starts[~is_holdout], lengths[~is_holdout])
    model = LanguageModel(
        languages.tolist(),
        *trainer.fit(train_snippets, labels[~is_holdout], len(languages), seed),
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model,
        texts.excerpts(starts[is_holdout], lengths[is_holdout]),
        labels[is_holdout],
        precision,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (most likely language), `score` (its probability) and `rejected` (score below the threshold).

    Texts that are null or contain no letters are labelled `und` with score 0 and rejected.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    prediction = apply_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.predict(texts), schema
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def _sample_by_language(texts: DataFrame, max_rows: int, seed: int) -> DataFrame:
    top_languages = materialize(
        texts.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_rows)
    )
    rows_per_language = max_rows / max(top_languages.count(), 1)
    sample_hash = pmod(xxhash64("lang", "text", lit(seed)), col("count"))
    stratified_sample = (
        texts.join(broadcast(top_languages), "lang")
        .filter(sample_hash < rows_per_language)
        .select("lang", "text")
        .distinct()
    )
    return bounded_sample(materialize(stratified_sample), "text", max_rows, seed)


def _split_into_snippets(
    texts: Letters, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split every text into snippets at word boundaries and return their row indices, start offsets and lengths."""
    (word_boundaries,) = (texts.points == 0).nonzero()
    boundary_indices = rng.choice(SNIPPET_WORDS, len(word_boundaries)).cumsum()
    is_non_empty = texts.lengths > 0
    text_boundaries = np.hstack(
        [texts.offsets[:-1][is_non_empty], texts.offsets[1:][is_non_empty] - 1]
    )
    split_points = np.union1d(
        word_boundaries[boundary_indices[boundary_indices < len(word_boundaries)]],
        text_boundaries,
    )
    within_text = np.diff(split_points) > 1
    starts = split_points[:-1][within_text]
    return (
        np.searchsorted(texts.offsets, starts, "right") - 1,
        starts,
        np.diff(split_points)[within_text] + 1,
    )


def _calibrate(
    model: LanguageModel, texts: Letters, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Grid-search the logit scaling for minimum log loss, then set the lowest threshold that reaches `precision`."""
    logits = model.logits(texts)
    rows = np.arange(len(labels))

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, texts.lengths)[rows, labels] + 1e-6
        ).mean()

    grid = product(np.geomspace(0.05, 4, 20), (0, 0.25, 0.5))
    model = min(
        (replace(model, scale=scale, growth=exponent) for scale, exponent in grid),
        key=log_loss,
    )
    scores = model.probabilities(logits, texts.lengths).max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    meets_precision = (logits.argmax(axis=1) == labels)[
        descending_order
    ].cumsum() >= precision * (rows + 1)
    return replace(
        model, min_score=scores[descending_order][meets_precision].min(initial=np.inf)
    )
