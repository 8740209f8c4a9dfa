"""Toxicity scoring with a factorization machine, which can learn that two terms are toxic only in combination."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from duebook.llm.arrays import count_distinct, mix_hash, lengths_to_offsets
from duebook.llm.factorization_machine import (
    FactorizationMachine,
    FactorizationMachineTrainer,
)
from duebook.llm.frames import collect_within_budget, labelled_sample
from duebook.llm.tasks import apply_text_udf
from duebook.llm.text import TextBatch

MIN_TOXICITY = 0.5
HASH_BITS = 22
STEM_LENGTHS = (4, 5, 6)
# Feature values are sqrt(term frequency per this many words), so an isolated word has little weight in a long document.
PASSAGE_WORDS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_terms: int = 8_000_000,
    trainer: FactorizationMachineTrainer = FactorizationMachineTrainer(),
    seed: int = 42,
) -> FactorizationMachine:
    """Fit a model to `labels` (doc_id, label: 1 for toxic) on a seeded sample of untruncated labelled documents.

    The sample is capped at `max_rows` documents and `max_terms` terms (8 bytes each). See `labelled_sample` for how
    irregular labels are handled. If there are no labels, every text scores 0.1.
    """
    features_col = apply_text_udf(
        docs.sparkSession, _build_term_lists, "terms array<int>, values array<float>"
    )
    sample_df = labelled_sample(docs, labels, max_rows, seed).select(
        "doc_id", "label", features_col.alias("row")
    )
    table = collect_within_budget(
        sample_df.select("doc_id", "label", "row.*"), size("terms"), max_terms, seed
    )
    terms, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "values")
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    return trainer.fit(offsets, terms, values, table["label"].to_numpy(), seed)


def with_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `score`, the probability that the text is toxic. Null or wordless texts are scored by the bias term alone."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: list[str]) -> pa.Array:
        return pa.array(
            broadcast_model.value.probabilities(*hash_terms(texts), len(texts))
        )

    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, score_texts, "double")
    )


def hash_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and feature value of each distinct term in each text.

    Terms are lowercased words plus prefix stems, which let inflected forms share features.
    """
    batch = TextBatch(texts)
    words = batch.words()
    rows, hashes = [words.rows], [words.hashes]
    for length in STEM_LENGTHS:
        has_stem = words.ends - words.starts > length
        rows.append(words.rows[has_stem])
        hashes.append(
            mix_hash(
                batch.slices.between(
                    words.starts[has_stem], words.starts[has_stem] + length
                )
            )
        )
    rows, terms, counts = count_distinct(
        np.concatenate(rows), np.concatenate(hashes) >> 64 - HASH_BITS << 16
    )
    values = np.sqrt(counts * PASSAGE_WORDS / (words.per_row + PASSAGE_WORDS)[rows])
    return rows, terms.astype(np.int32), values.astype(np.float32)


def _build_term_lists(texts: list[str]) -> pa.Array:
    rows, *columns = hash_terms(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "values"])
