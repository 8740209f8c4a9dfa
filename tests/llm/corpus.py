"""Helpers for building synthetic text and DataFrames in tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ko ri mu te sa lo ni ve da pu ge zo fi ha".split()


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)


def words(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, num_words, syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with unique tokens."""
    tokens = text.split()
    for i in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, merging labels one edge at a time."""
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
