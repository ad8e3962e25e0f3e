"""Append-only sinks for streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import HOUR_MS, floor_to, is_valid_epoch_ms
from tickloom.schemas import METRIC_SAMPLE
from tickloom.sinks.append import Commit, append_once, read_parquet_or_empty


class Journal:
    """A Parquet table partitioned by ``time_ms`` truncated to the hour; invalid timestamps go to the null partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_ms: Column
    ):
        self.spark = spark
        self.schema = schema
        self.path = path
        self._hour = F.when(is_valid_epoch_ms(time_ms), floor_to(time_ms, HOUR_MS))

    def append(self, df: DataFrame, commit: Commit) -> None:
        """Append ``df`` unless ``commit`` has already been applied."""
        output_df = df.select(*self.schema.names, self._hour.alias("hour_ms"))
        append_once(output_df, self.path, commit, ["hour_ms"])

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return read_parquet_or_empty(self.spark, self.path, self.schema)


def get_metrics_journal(spark: SparkSession, output_dir: str) -> Journal:
    """Return the journal to which a job publishes its metric samples."""
    return Journal(
        spark, f"{output_dir}/metric_samples", METRIC_SAMPLE, F.unix_millis("ts")
    )
