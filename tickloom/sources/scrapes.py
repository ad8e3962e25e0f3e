"""Read and write directories of metric samples in the Prometheus text format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.scrapes import parse_sample_lines, format_sample_line


def write_sample_text(samples_df: DataFrame, path: str) -> None:
    """Write metric samples as text files to a new directory."""
    samples_df.select(format_sample_line()).write.text(path)


def read_sample_text(spark: SparkSession, path: str) -> DataFrame:
    """Read samples from a directory of text files; missing timestamps default to the file modification time."""
    return _parse_samples(spark.read.text(path, lineSep="\n"))


def stream_sample_text(spark: SparkSession, path: str) -> DataFrame:
    """Stream samples from the files that a scraper writes to the directory; see ``read_sample_text``."""
    return _parse_samples(spark.readStream.text(path, lineSep="\n"))


def _parse_samples(lines_df: DataFrame) -> DataFrame:
    scraped_at = F.col("_metadata.file_modification_time").alias("scraped_at")
    return parse_sample_lines(lines_df.select(F.col("value").alias("line"), scraped_at))
