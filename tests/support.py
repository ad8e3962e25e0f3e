"""Helpers for building small test inputs and comparing results against DuckDB."""

import contextlib
import datetime
import io
import json
import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.plans.sql import load_sql
from tickloom.sources.tables import TABLE_SCHEMAS

# 2025-03-01 00:00:00 UTC
MIDNIGHT_MS = 1_740_787_200_000
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT_MS``."""
    return EPOCH + datetime.timedelta(milliseconds=MIDNIGHT_MS, seconds=seconds)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_topic_record(
    offset: int, message: dict | bytes | None, partition: int = 0, appended_s: float = 0
) -> dict:
    value = json.dumps(message).encode() if isinstance(message, dict) else message
    return {
        "partition_id": partition,
        "log_offset": offset,
        "topic": "test",
        "appended_at": timestamp_at(appended_s),
        "msg_value": value,
    }


def make_tick(
    second: float, precio: float | None = 1.0, par: str | None = "A", **columns
) -> dict:
    """Build a history row for a tick ``second`` seconds after ``MIDNIGHT_MS``."""
    timestamp = MIDNIGHT_MS + round(second * 1000)
    return {
        "par": par,
        "precio": precio,
        "timestamp": timestamp,
        "fecha": timestamp_at(second).date(),
        **columns,
    }


def candle(
    minute: int, close: float | None = 1.0, par: str | None = "A", **columns
) -> dict:
    """Build a history row for a closed one-minute candle opening ``minute`` minutes after ``MIDNIGHT_MS``."""
    open_time = MIDNIGHT_MS + minute * 60_000
    time_columns = {
        "open_time": open_time,
        "timestamp": open_time + 60_000,
        "fecha": timestamp_at(minute * 60 + 60).date(),
    }
    return {
        "par": par,
        "intervalo": "1m",
        "cerrada": True,
        "close": close,
        **time_columns,
        **columns,
    }


def as_message(row: dict) -> dict:
    """Convert a tick or candle history row to its topic message by dropping ``fecha``."""
    return {name: value for name, value in row.items() if name != "fecha"}


def make_metric_samples(
    metric: str, values: Mapping[float, float | None], **labels: str
) -> list[dict]:
    """Build the samples of one series from ``values``, keyed by seconds after ``MIDNIGHT_MS``."""
    label_entries = list(labels.items())
    return [
        {
            "metric": metric,
            "labels": label_entries,
            "ts": timestamp_at(second),
            "value": value,
        }
        for second, value in values.items()
    ]


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def expected(data_dir: Path | str, name: str) -> pa.Table:
    return run_sql(data_dir, load_sql(name))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalising timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.cast(_normalise_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return sorted(collect_tuples(result), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, reference = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, reference)
    )
    assert [(f.name, _normalise_type(f.type)) for f in actual.schema] == [
        (f.name, _normalise_type(f.type)) for f in reference.schema
    ]
    assert actual.num_rows == reference.num_rows
    for row, reference_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(reference)
    ):
        assert all(map(_is_close, row, reference_row)), f"{row} != {reference_row}"


def _normalise_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    )
    return non_float_key, tuple(
        float(f"{value:.10g}") for value in row if isinstance(value, float)
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
