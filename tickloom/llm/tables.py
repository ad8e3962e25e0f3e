"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    ``documents``      ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    ``labels``         ``doc_id``, ``quality`` (1 for good)
    ``benchmark``      ``item_id``, ``text``
    ``pages``          ``page_id``, ``url``, ``html``
    ``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(table_path(data_dir, table_name))
