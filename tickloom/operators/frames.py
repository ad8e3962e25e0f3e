"""Parse the feed's raw socket frames into typed ticks and candles."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import hour_start, format_receipt_time
from tickloom.functions.columns import map_lookup, upper_case, with_columns_once
from tickloom.functions.market import has_pair, percent_change
from tickloom.functions.parsing import (
    decimal_number,
    is_object,
    get_variant_field,
    parse_json_variant,
    extract_variant,
)
from tickloom.schemas import KLINE, LONG, STRING, TICKER, TIMESTAMP, record

# Maps feed event types to message types.
EVENT_TYPES = {"24hrMiniTicker": "ticker", "kline": "kline"}

# Maps numeric columns to feed field names: first those shared by ticks and candles, then tick-only ones.
SHARED_NUMERIC_FIELDS = {
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volumen": "v",
}
TICKER_NUMERIC_FIELDS = {"volumen_q": "q", "cambio_pct": "P"}

SENT = "sent"
QUARANTINED_FRAME = record(
    frame_id=LONG, received_at=TIMESTAMP, payload=STRING, reason=STRING
)


def _number_text(column: str, field: str) -> Column:
    """Extract a quoted or unquoted field as a string: null if missing, empty if it is a JSON null."""
    return F.coalesce(
        get_variant_field(column, field, "string"),
        F.when(get_variant_field(column, field).isNotNull(), ""),
    )


def _parse_number(column: str) -> Column:
    """Parse a ``_number_text`` column as a number: null if missing, NaN if present but unparseable."""
    return F.when(
        F.col(column).isNotNull(),
        F.coalesce(decimal_number(F.col(column)), F.lit(float("nan"))),
    )


def _member_or_default(
    column: str, field: str, data_type: str, default: object
) -> Column:
    return F.coalesce(
        get_variant_field(column, field, data_type),
        F.when(get_variant_field(column, field).isNull(), default),
    )


def _parse_events(frames: DataFrame) -> DataFrame:
    """Extract each frame's event fields, leaving prices, volumes, change and event time as strings."""
    envelope = extract_variant(F.col("parsed"))
    is_tick = F.col("tipo") == "ticker"
    is_candle = F.col("tipo") == "kline"
    events = (
        frames.filter(F.col("payload").isNotNull())
        .transform(
            with_columns_once, parsed=parse_json_variant(frames.sparkSession, "payload")
        )
        .withColumn("event", F.coalesce(get_variant_field(envelope, "data"), envelope))
        .withColumn(
            "tipo", map_lookup(EVENT_TYPES, get_variant_field("event", "e", "string"))
        )
        .withColumn("candle", F.when(is_candle, get_variant_field("event", "k")))
        .withColumn(
            "prices", F.when(is_tick, F.col("event")).otherwise(F.col("candle"))
        )
    )
    fields = {
        "is_object": F.col("tipo").isNotNull() | is_object("event"),
        "par": get_variant_field("event", "s", "string"),
        "event_ms": _number_text("event", "E"),
        **{
            name: _number_text("prices", json_key)
            for name, json_key in SHARED_NUMERIC_FIELDS.items()
        },
        **{
            name: F.when(is_tick, _number_text("prices", json_key))
            for name, json_key in TICKER_NUMERIC_FIELDS.items()
        },
        "intervalo": get_variant_field("candle", "i", "string"),
        "open_time": get_variant_field("candle", "t", "bigint"),
        "close_time": get_variant_field("candle", "T", "bigint"),
        "cerrada": _member_or_default("candle", "x", "boolean", False),
        "num_trades": _member_or_default("candle", "n", "bigint", 0),
    }
    return with_columns_once(events, **fields).select(
        "frame_id", "received_at", "payload", "tipo", *fields
    )


def classify_frames(
    frames: DataFrame, pairs: Collection[str] | None = None
) -> DataFrame:
    """Parse each frame with a non-null payload once and assign its ``outcome``.

    The event is the payload's ``data`` field, or the whole payload if that field is absent. The outcome is
    ``bad_json``, ``ignored`` (unsupported event type), ``no_pair``, ``unwatched`` (not in ``pairs``, if
    given), ``bad_number`` or ``sent``. ``tipo`` is the message type, missing numbers are
    null, and only rejected frames keep their payload.
    """
    # Convert in a separate step: combined with the extraction, the generated method would
    # exceed the JVM's JIT compilation size limit and run four times slower.
    numbers = {
        name: _parse_number(name)
        for name in ("event_ms", *SHARED_NUMERIC_FIELDS, *TICKER_NUMERIC_FIELDS)
    }
    event_ms = F.col("event_ms").try_cast("bigint")
    has_invalid_number = F.isnan(
        F.greatest(*SHARED_NUMERIC_FIELDS, *TICKER_NUMERIC_FIELDS)
    )
    outcome = (
        F.when(~F.col("is_object"), "bad_json")
        .when(F.col("tipo").isNull(), "ignored")
        .when(~has_pair(), "no_pair")
        .when(
            F.lit(False) if pairs is None else ~F.col("par").isin(*pairs), "unwatched"
        )
        .when(
            has_invalid_number | (F.col("event_ms").isNotNull() & event_ms.isNull()),
            "bad_number",
        )
        .otherwise(SENT)
    )
    output_columns = {
        "payload": F.when(F.col("outcome") != SENT, F.col("payload")),
        "timestamp": F.coalesce(event_ms, F.unix_millis("received_at")),
        "ts_iso": format_receipt_time("received_at"),
    }
    typed_events = with_columns_once(
        _parse_events(frames), par=upper_case("par"), **numbers
    )
    return (
        typed_events.withColumn("outcome", outcome)
        .withColumns(output_columns)
        .drop("is_object", "event_ms")
    )


def _filter_accepted(classified: DataFrame, message_type: str) -> DataFrame:
    return classified.filter(
        (F.col("outcome") == SENT) & (F.col("tipo") == message_type)
    )


def frame_ticks(classified: DataFrame) -> DataFrame:
    """Return the accepted ticks, filling missing numbers with 0.

    A missing change would suppress pump and dump alerts, so ``cambio_pct_filled`` derives it from
    the open and the price.
    """
    return (
        _filter_accepted(classified, "ticker")
        .fillna(0.0, list(SHARED_NUMERIC_FIELDS))
        .withColumn(
            "cambio_pct_filled",
            F.coalesce("cambio_pct", percent_change("open", "close")),
        )
        .fillna(0.0, list(TICKER_NUMERIC_FIELDS))
        .withColumnRenamed("close", "precio")
        .select("frame_id", "received_at", *TICKER.names, "cambio_pct_filled")
    )


def frame_candles(classified: DataFrame) -> DataFrame:
    """Return the accepted candles as flat rows, filling missing numbers with 0."""
    candles = _filter_accepted(classified, "kline").fillna(
        0.0, list(SHARED_NUMERIC_FIELDS)
    )
    return candles.select("frame_id", "received_at", *KLINE.names)


def get_rejected_frames(classified: DataFrame) -> DataFrame:
    """Return the frames to quarantine, with their payload and rejection reason."""
    rejected = classified.filter(F.col("outcome") != SENT).withColumnRenamed(
        "outcome", "reason"
    )
    return rejected.select(*QUARANTINED_FRAME.names)


def count_hourly_outcomes(classified: DataFrame) -> DataFrame:
    """Count frames per hour received, message type and outcome."""
    grouped = classified.groupBy(
        hour_start("received_at").alias("hour_start"), "tipo", "outcome"
    )
    return grouped.agg(
        F.count("*").alias("num_frames"), F.min("frame_id").alias("first_frame_id")
    )
