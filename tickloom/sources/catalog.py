"""Register a history dataset as an external partitioned table for Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import enforce_schema
from tickloom.sources.history import (
    HISTORY_PARTITION_COLS,
    get_storage_schema,
    decode_partition_pairs,
)
from tickloom.sources.storage import Location


def register_history(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> DataFrame:
    """Create ``table`` at ``path`` if it does not exist, and recover its partitions from storage.

    Call this again to pick up newly written or compacted data. The table is external, so dropping
    it does not delete the files.
    """
    table_dir = Location(spark, path)
    table_dir.make_folder()
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in get_storage_schema(schema)
    )
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(HISTORY_PARTITION_COLS)}) LOCATION :path",
        # The catalog would resolve a relative path against its warehouse directory.
        args={"table": table, "path": table_dir.absolute()},
    )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return enforce_schema(
        decode_partition_pairs(spark.table(table), path), schema, f"table {table}"
    )
