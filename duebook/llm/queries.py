"""Predefined queries that run the document and vector operators on a corpus folder with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from duebook.llm.boosted_trees import BoostedTrees
from duebook.llm.decontamination import find_leaks, split_question_answer
from duebook.llm.embedding_duplicates import embedding_duplicates
from duebook.llm.language_id import fit_language_model, with_language
from duebook.llm.mixing import MixConfig, plan_mix
from duebook.llm.near_duplicates import cluster_near_duplicates
from duebook.llm.quality import MIN_QUALITY, fit_quality_model, with_quality
from duebook.llm.repeated_passages import remove_repeated_passages
from duebook.llm.tables import CorpusFolder
from duebook.llm.toxicity import MIN_TOXICITY, fit_toxicity_model, with_toxicity

# Weights cycle through 5, 2, 1 in source name order.
STANDARD_MIX = MixConfig(lambda sources: list(islice(cycle((5, 2, 1)), len(sources))))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return cluster_near_duplicates(CorpusFolder(spark, data_dir).documents())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels for evaluation."""
    corpus = CorpusFolder(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = corpus.labels().filter(~held_out).selectExpr("doc_id", "toxic AS label")
    model = fit_toxicity_model(corpus.documents(), labels)
    return _select_predictions(
        with_toxicity(corpus.documents(), model), held_out, MIN_TOXICITY
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count, and maximum question and answer overlaps."""
    corpus = CorpusFolder(spark, data_dir)
    max_overlaps = (
        F.max(name).alias(name) for name in ("question_overlap", "answer_overlap")
    )
    leaks = find_leaks(corpus.documents(), split_question_answer(corpus.benchmark()))
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaked")).agg(
        count("*").alias("n_items"), *max_overlaps
    )
    joined = (
        corpus.documents()
        .select("doc_id")
        .join(leaks_by_doc, expr("doc_id <=> leaked"), "left")
    )
    metric_cols = leaks_by_doc.columns[1:]
    return joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), *metric_cols
    ).fillna(0, metric_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    corpus = CorpusFolder(spark, data_dir)
    return _select_predictions(
        with_quality(corpus.documents(), train_quality_model(corpus)),
        _in_fold(2, of=4),
        MIN_QUALITY,
    )


def train_quality_model(corpus: CorpusFolder) -> BoostedTrees:
    labels = (
        corpus.labels()
        .filter(~_in_fold(2, of=4))
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(corpus.documents(), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier passages of 100+ bytes, with a digest of the remaining bytes."""
    cleaned = remove_repeated_passages(
        CorpusFolder(spark, data_dir).documents().select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9 and its connected component."""
    return embedding_duplicates(CorpusFolder(spark, data_dir).embeddings())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, including repeats, alongside its source's target."""
    plan = plan_mix(CorpusFolder(spark, data_dir).documents(), STANDARD_MIX)
    sampled_words_expr = (
        "aggregate(spans, 0L, (words, span) -> words + span.n_words) AS taken"
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words_expr, "source"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, holding out 20% of the documents from training."""
    docs = CorpusFolder(spark, data_dir).documents()
    held_out = _in_fold(0, of=5)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
