"""Readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sources.inputs import read_table


@dataclass(frozen=True)
class CorpusFolder:
    """A directory containing the corpus tables as Parquet under their standard names."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    def labels(self) -> DataFrame:
        """Read the human-annotated binary labels (0 or 1), which cover a subset of the documents."""
        return self._read("labels", "doc_id long, quality int, toxic int")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from the training data."""
        return self._read("benchmark", "item_id long, text string")

    def embeddings(self) -> DataFrame:
        return self._read("embeddings", "vec_id long, embedding array<double>")

    def pages(self) -> DataFrame:
        """Read the raw crawled web pages."""
        return self._read("pages", "page_id long, url string, html string")

    def conversations(self) -> DataFrame:
        """Read the chat conversations, one row per turn."""
        return self._read(
            "conversations", "conv_id long, turn long, role string, text string"
        )

    def _read(self, table_name: str, schema_ddl: str) -> DataFrame:
        return read_table(
            self.spark,
            f"{self.path}/{table_name}.parquet",
            StructType.fromDDL(schema_ddl),
        )
