"""Encode ticks and candles as topic records, and decode them."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.datasets import Dataset
from tickloom.functions.columns import with_columns_once
from tickloom.functions.market import has_pair
from tickloom.functions.parsing import parse_json_struct, extract_struct
from tickloom.schemas import KLINE, STRING, TICKER, TOPIC_RECORD, record, select_fields

QUARANTINED_RECORD = record(TOPIC_RECORD, reason=STRING)

TOPIC_PARTITIONS = 2


def encode(
    df: DataFrame,
    dataset: Dataset,
    offset: Column,
    appended_at: Column,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Encode rows as UTF-8 JSON topic records with the dataset's message schema, keyed and partitioned by pair."""
    return df.select(
        F.pmod(F.xxhash64("par"), F.lit(num_partitions)).alias("partition_id"),
        offset.alias("log_offset"),
        F.lit(dataset.topic).alias("topic"),
        appended_at.alias("appended_at"),
        F.col("par").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*dataset.message.names), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def prefilter_by_pairs(records: DataFrame, pairs: Collection[str]) -> DataFrame:
    """Drop records that cannot match any of ``pairs``, to avoid parsing them.

    A matching message must contain either the literal pair name or an escape sequence.
    """
    payload = F.col("msg_value").cast("string")
    may_match = payload.contains("\\")
    for pair in pairs:
        may_match |= payload.contains(pair)
    return records.filter(may_match)


def decode(records: DataFrame, schema: StructType, **faults: Column) -> DataFrame:
    """Parse each record into ``schema`` columns, adding a rejection ``reason`` if it is invalid.

    The reason is ``bad_json``, ``no_pair`` or the name of the first true condition in ``faults``. Unknown
    fields are ignored; missing fields and type mismatches, such as quoted numbers, become null.
    Only invalid records keep their raw value.
    """
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    reason = F.when(F.col("parsed").isNull(), "bad_json").when(~has_pair(), "no_pair")
    for name, condition in faults.items():
        reason = reason.when(condition, name)
    return (
        with_columns_once(records, parsed=parse_json_struct(payload, schema))
        .withColumn("parsed", extract_struct(F.col("parsed")))
        .withColumns({name: F.col("parsed")[name] for name in schema.names})
        .withColumn("reason", reason)
        .withColumn(
            "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        )
        .drop("parsed")
    )


def decode_timed(records: DataFrame, schema: StructType) -> DataFrame:
    """Like ``decode``, but also reject messages without an event time."""
    return decode(records, schema, no_timestamp=F.col("timestamp").isNull())


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages with their partition, offset and ``appended_at``."""
    return decoded.filter(F.col("reason").isNull()).drop(
        "reason", "topic", "msg_key", "msg_value"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their partition, offset, raw value and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINED_RECORD.names)


def _decode_valid_messages(
    records: DataFrame,
    schema: StructType,
    fields: tuple[str, ...],
    need_timestamp: bool,
) -> DataFrame:
    decoder = decode_timed if need_timestamp else decode
    return filter_valid_messages(
        decoder(records, select_fields(schema, "par", "timestamp", *fields))
    )


def ticks(records: DataFrame, *fields: str, need_timestamp: bool = True) -> DataFrame:
    """Return the valid ticks, decoding only ``par``, ``timestamp`` and ``fields``."""
    return _decode_valid_messages(records, TICKER, fields, need_timestamp)


def candles(records: DataFrame, *fields: str, need_timestamp: bool = True) -> DataFrame:
    """Return the valid candles, decoding only ``par``, ``timestamp`` and ``fields``."""
    return _decode_valid_messages(records, KLINE, fields, need_timestamp)


def deduplicate_messages(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping all columns of the first message the broker received."""
    order_columns = ["appended_at", "partition_id", "log_offset"]
    value_columns = [
        name for name in messages.columns if name not in (*keys, *order_columns)
    ]
    earliest = messages.groupBy(*reversed(keys)).agg(
        F.min(F.struct(*order_columns, *value_columns)).alias("first")
    )
    return earliest.select(*keys, "first.*")
