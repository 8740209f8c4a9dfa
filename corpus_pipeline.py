"""Build a training mix from raw documents: filter, deduplicate, remove repeated passages, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py hdfs:///corpus hdfs:///mix

`sf_dir` is a directory containing the `documents`, `labels` and `benchmark` tables. Each stage consumes the full output
of the previous one, and all but the last return exactly the columns of `documents`. See each stage's underlying
operator for how nulls and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from duebook.llm.decontamination import drop_contaminated, split_question_answer
from duebook.llm.frames import materialize
from duebook.llm.mixing import mix_sources
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.quality import drop_low_quality
from duebook.llm.queries import STANDARD_MIX, train_quality_model
from duebook.llm.repeated_passages import remove_repeated_passages
from duebook.llm.tables import CorpusFolder
from duebook.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    return drop_low_quality(
        docs.select(COLUMNS), train_quality_model(CorpusFolder(spark, sf_dir))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more, and drop documents that become empty as a result."""
    cleaned_df = remove_repeated_passages(docs.select(COLUMNS))
    has_removed_spans = size("removed_spans") > 0
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    updated_df = cleaned_df.withColumns(
        {
            name: when(has_removed_spans, expr).otherwise(col(name))
            for name, expr in updates.items()
        }
    )
    # A plain filter on the new text would make Spark compute it twice.
    retained_rows = when(
        ~has_removed_spans | (col("text") != ""), array(struct(*COLUMNS))
    )
    return updated_df.select(inline(retained_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs.select(COLUMNS),
        split_question_answer(CorpusFolder(spark, sf_dir).benchmark()),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample text spans to match the target source weights, and assign each span to a shard."""
    return mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    docs = CorpusFolder(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix, partitioned by shard")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output, partitionBy="shard"
    )
