"""Test helpers for synthetic text and DataFrames with the edge-case rows and columns every operator must handle."""

import random
import string
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.lookups import BROADCAST_SETTING

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zé ün".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "İstanbul ÉTÉ\u00a0été 東京 🙂\x00z",
    "a\n\n a \r\n",
    "y" * 3000,
]


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, word_count: int = 60) -> str:
    return " ".join(random_words(seed, word_count))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def table(
    spark, rows, schema: str = "doc_id long, text string", partitions: int = 2
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        partitions
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting. Each column holds its own name as a literal."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.name")))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows) -> list:
    return sorted(rows, key=repr)


@contextmanager
def without_broadcasts(spark):
    spark.conf.set(BROADCAST_SETTING, "-1")
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_SETTING)
