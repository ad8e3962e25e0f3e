"""Schemas for all datasets the platform reads and writes.

Bigint timestamps are epoch milliseconds. Market columns keep the Spanish names used in
storage: par (pair), precio (price), volumen (volume), cambio_pct (24-hour change), fecha (date),
cerrada (closed) and intervalo (candle interval).
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
LABELS = MapType(STRING, STRING)


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields in the given order, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns from ``df``, or raise ``SchemaMismatch`` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{source_name}: " + "; ".join(mismatches))
    return df.select(*schema.names)


FEED_FRAME = record(
    frame_id=LONG, received_at=TIMESTAMP, payload=STRING, socket_error=STRING
)

POSITION = record(partition_id=LONG, log_offset=LONG)
TOPIC_RECORD = record(
    POSITION, topic=STRING, appended_at=TIMESTAMP, msg_key=BINARY, msg_value=BINARY
)

TICKER = record(
    tipo=STRING,
    par=STRING,
    precio=DOUBLE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    volumen=DOUBLE,
    volumen_q=DOUBLE,
    cambio_pct=DOUBLE,
    timestamp=LONG,
    ts_iso=STRING,
)
KLINE = record(
    tipo=STRING,
    par=STRING,
    intervalo=STRING,
    open_time=LONG,
    close_time=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volumen=DOUBLE,
    cerrada=BOOLEAN,
    num_trades=LONG,
    timestamp=LONG,
    ts_iso=STRING,
)
TICKER_HISTORY = record(TICKER, fecha=DATE)
KLINE_HISTORY = record(KLINE, fecha=DATE)

# Ingestion also stores derived columns and each row's source topic partition and offset.
INGESTED_TICKER = record(
    TICKER, record(event_time=TIMESTAMP, fecha=DATE, alerta_pump_dump=BOOLEAN), POSITION
)
INGESTED_KLINE = record(KLINE_HISTORY, POSITION)

METRIC_SAMPLE = record(metric=STRING, labels=LABELS, ts=TIMESTAMP, value=DOUBLE)

SEND_LOG = record(
    send_id=LONG,
    topic=STRING,
    par=STRING,
    sent_at=TIMESTAMP,
    latency_s=DOUBLE,
    send_error=STRING,
)
BATCH_LOG = record(
    site_id=LONG,
    query_name=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    input_rows=LONG,
    duration_s=DOUBLE,
)
LOG_OFFSETS = record(
    site_id=LONG,
    topic=STRING,
    partition_id=LONG,
    polled_at=TIMESTAMP,
    begin_offset=LONG,
    end_offset=LONG,
)
GROUP_COMMITS = record(
    site_id=LONG,
    group_name=STRING,
    topic=STRING,
    partition_id=LONG,
    committed_at=TIMESTAMP,
    committed_offset=LONG,
)
WATCHLISTS = record(list_id=LONG, pairs=STRING)
