"""Synthetic text and edge-case tables for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "label",
    "size",
    "spans",
    "score",
    "fingerprint",
    "host",
    "place",
    "a.b`",
)


class Writer:
    """Generates words from the given syllables, with Zipf-distributed frequencies."""

    def __init__(self, syllables: str = "ka lo mi ne ru sa ti vo", seed: int = 0):
        self.random = random.Random(seed)
        parts = syllables.split()
        self.vocabulary = [
            "".join(word) for n in (1, 2, 3) for word in product(parts, repeat=n)
        ]
        self.odds = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self.odds, k=count)

    def text(self, word_count: int) -> str:
        return " ".join(self.words(word_count))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' own."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(arrow_table).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate the texts, adding null, empty and blank ones, a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, None, "", " \t\n"]))
    return [*rows, rows[0], (None, texts[0])]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
