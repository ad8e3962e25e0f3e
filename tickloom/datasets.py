"""Tick and candle dataset definitions: topics, schemas and deduplication keys."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tickloom import schemas


@dataclass(frozen=True)
class Dataset:
    """Configuration for a message type and its history table.

    ``history`` defines the columns common to all stored rows; ``ingested`` is the full schema written by ingestion.
    Rows with the same ``key`` are versions of one event. The one that sorts highest by ``ranking`` takes precedence.
    """

    name: str
    topic: str
    trigger_seconds: int
    message: StructType
    history: StructType
    ingested: StructType
    key: tuple[str, ...]
    ranking: tuple[str, ...]


# Prefer the most recently received version of a tick; the other ranking columns are tie-breakers.
TICKS = Dataset(
    name="ticker",
    topic="market.ticker",
    trigger_seconds=10,
    message=schemas.TICKER,
    history=schemas.TICKER_HISTORY,
    ingested=schemas.INGESTED_TICKER,
    key=("par", "timestamp"),
    ranking=(
        "ts_iso",
        "precio",
        "cambio_pct",
        "volumen",
        "volumen_q",
        "open",
        "high",
        "low",
        "tipo",
    ),
)

# Prefer a closed candle over any open-candle update, then the latest message.
CANDLES = Dataset(
    name="kline",
    topic="market.kline",
    trigger_seconds=30,
    message=schemas.KLINE,
    history=schemas.KLINE_HISTORY,
    ingested=schemas.INGESTED_KLINE,
    key=("par", "intervalo", "open_time"),
    ranking=(
        "cerrada",
        "timestamp",
        "ts_iso",
        "close",
        "volumen",
        "open",
        "high",
        "low",
        "num_trades",
    ),
)

DATASETS = {dataset.name: dataset for dataset in (TICKS, CANDLES)}
