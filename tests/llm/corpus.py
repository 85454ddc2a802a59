"""Helpers for building small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "rank",
    "key",
    "node",
    "start",
    "hits",
    "count",
    "bucket",
    "id",
    "c0",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İ ÄÖ ß 睡眠 🌙\x00\x1c end",
    "12 + 34 = ?",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [float("nan")] * 4,
    [float("-inf")] * 4,
]


def table(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """Create a three-partition DataFrame so duplicates occur both within and across tasks."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def add_colliding_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def preserves_colliding_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
