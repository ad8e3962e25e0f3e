"""Readers for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources.storage import Location

TABLE_SCHEMAS = {
    "feed_frames": schemas.FEED_FRAME,
    "ticker_topic": schemas.TOPIC_RECORD,
    "kline_topic": schemas.TOPIC_RECORD,
    "ticker_history": schemas.TICKER_HISTORY,
    "kline_history": schemas.KLINE_HISTORY,
    "metric_samples": schemas.METRIC_SAMPLE,
    "send_log": schemas.SEND_LOG,
    "batch_log": schemas.BATCH_LOG,
    "log_offsets": schemas.LOG_OFFSETS,
    "group_commits": schemas.GROUP_COMMITS,
    "watchlists": schemas.WATCHLISTS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream."""
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest first. ``path`` may be a glob pattern."""
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # The file source only accepts directories and globs, so pass a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
