"""Storage maintenance jobs: compaction, backfill and retention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.datasets import Dataset
from tickloom.functions.clock import DAY_MS, HOUR_US, utc_date
from tickloom.functions.market import has_pair
from tickloom.operators import messages
from tickloom.operators.versions import greatest_version
from tickloom.schemas import METRIC_SAMPLE
from tickloom.session import cached, cut_lineage, scratch_scope
from tickloom.sinks.append import read_parquet_or_empty
from tickloom.sinks.folders import publish_snapshot
from tickloom.sinks.history import (
    append_history,
    decode_for_history,
    recover_interrupted_append,
    archive_files,
)
from tickloom.sinks.tables import SlicedTable
from tickloom.sources.history import (
    ALL_DATES,
    DateRange,
    read_matching_partitions,
    read_partitions,
    source_file,
)
from tickloom.sources.storage import Location

RETENTION_HOURS = 15 * 24


class RowCountMismatchError(RuntimeError):
    """Raised when a rewrite's retained, removed and quarantined row counts do not sum to its input row count."""


def compact_history(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    quarantine: str,
    dates: DateRange = ALL_DATES,
) -> None:
    """Compact ``dates`` of a history in place, keeping only the highest-ranked version of each tick or candle.

    Rows with an incomplete key go to ``quarantine``. The output is validated and appended before the old files are
    archived, so an interruption never hides rows; it can leave duplicates, which a rerun removes. Other date
    partitions are not modified, so only a compaction of all dates corrects a wrong ``fecha``.
    """
    history_folder = Location(spark, path)
    if not history_folder.is_folder() or history_folder.last_child("*.parquet"):
        raise FileNotFoundError(f"{path} is no history in folders by pair and date")
    recover_interrupted_append(read_partitions(spark, path, dataset.ingested, []), path)
    history = dates.select(
        read_partitions(spark, path, dataset.ingested, None, source_file())
    )
    with scratch_scope():
        old_files = cut_lineage(history.select("source_file").distinct())
        _append_compacted(history, dataset, path, quarantine, redate=dates == ALL_DATES)
        archive_files(
            spark, path, (row.source_file for row in old_files.toLocalIterator())
        )


def compact_into(
    spark: SparkSession, source: str, path: str, dataset: Dataset, quarantine: str
) -> DataFrame:
    """Compact ``source``, in any layout, into a new history at ``path`` and return it. See ``compact_history``."""
    if Location(spark, path).children():
        raise FileExistsError(f"{path} is not empty")
    _append_compacted(
        read_partitions(spark, source, dataset.ingested, None, source_file()),
        dataset,
        path,
        quarantine,
    )
    return read_partitions(spark, path, dataset.history)


def _append_compacted(
    history: DataFrame,
    dataset: Dataset,
    path: str,
    quarantine: str,
    redate: bool = True,
) -> None:
    has_key = has_pair()
    for name in dataset.key:
        has_key &= F.col(name).isNotNull()
    tiebreakers = [
        name
        for name in dataset.ingested.names
        if name not in (*dataset.key, *dataset.ranking)
    ]
    # A candle with a null closed flag ranks as open.
    versions = history.filter(has_key).fillna(
        False, [name for name in history.columns if name == "cerrada"]
    )
    with scratch_scope():
        deduped = cut_lineage(
            greatest_version(
                versions,
                dataset.key,
                [*dataset.ranking, *tiebreakers],
                receipts=F.count("*"),
            )
        )
        invalid = cut_lineage(history.filter(~has_key).hint("rebalance"))
        n_unique, n_valid = deduped.select(
            F.count("*"), F.coalesce(F.sum("receipts"), F.lit(0))
        ).first()
        n_invalid = invalid.count()
        n_total = history.count()
        if n_valid + n_invalid != n_total:
            raise RowCountMismatchError(
                f"kept {n_unique}, removed {n_valid - n_unique}, quarantined {n_invalid} of {n_total}"
            )

        processed_files = (
            read_parquet_or_empty(history.sparkSession, quarantine, invalid.schema)
            .select("source_file")
            .distinct()
        )
        invalid.join(processed_files, "source_file", "left_anti").write.mode(
            "append"
        ).parquet(quarantine)
        append_history(
            deduped.withColumns(
                {"fecha": utc_date("timestamp")} if redate else {}
            ).drop("receipts"),
            path,
        )


def backfill_history(
    records: DataFrame, dataset: Dataset, history_path: str, quarantine_path: str
) -> DataFrame:
    """Insert and return the events in the topic ``records`` that are missing from the history.

    Events are deduplicated by key and event time, keeping the copy the broker received first. Only the
    partitions of the topic's pairs are listed, and only their keys within its event-time range are read.
    Existing files are never rewritten and the merge is idempotent: a rerun, even after an interruption,
    inserts only the events that are still missing.
    """
    event_key = list(dict.fromkeys([*dataset.key, "timestamp"]))
    null_checks = {
        f"no_{name}": F.col(name).isNull() for name in event_key if name != "par"
    }
    with cached(decode_for_history(records, dataset, **null_checks)) as decoded:
        publish_snapshot(messages.rejected(decoded), quarantine_path, ["reason"])
        valid = messages.filter_valid_messages(decoded)
        recover_interrupted_append(valid, history_path)
        min_ts, max_ts = valid.select(F.min("timestamp"), F.max("timestamp")).first()
        history = read_matching_partitions(valid, history_path, dataset.history, "par")
        existing_keys = (
            history.filter(F.col("timestamp").between(min_ts, max_ts))
            .select(*event_key)
            .distinct()
        )
        missing = messages.deduplicate_messages(valid, event_key).join(
            existing_keys, event_key, "left_anti"
        )
        inserted = cut_lineage(missing.select(*dataset.ingested.names))
    append_history(inserted, history_path)
    return inserted


def open_daily_sample_store(spark: SparkSession, path: str) -> SlicedTable:
    """Open a table of metric samples with one slice per UTC date."""
    return SlicedTable(
        spark, path, METRIC_SAMPLE, F.unix_millis("ts"), DAY_MS, sort_by=["metric"]
    )


def expire_samples(
    store: SlicedTable, keep_hours: int = RETENTION_HOURS, now: Column | None = None
) -> None:
    """Delete metric samples that are more than ``keep_hours`` older than the latest sample.

    The reference time is capped at ``now``, if given, so that a future-dated sample cannot expire
    all the others.

    Older slices are dropped without being read, the slice containing the cutoff is rewritten, and later
    ones are left unchanged. The files of dropped slices are freed by ``store.reclaim`` if this run wrote
    them, and are otherwise listed by ``unreferenced_folders``.
    """
    slices = store.slices()
    if not slices:
        return
    reference_ts = F.max("ts") if now is None else F.least(F.max("ts"), now)
    cutoff_us = (
        store.read(slices[-1:]).select(F.unix_micros(reference_ts)).first()[0]
        - keep_hours * HOUR_US
    )
    is_expired = F.col("ts") < F.timestamp_micros(F.lit(cutoff_us))
    boundary_slice = store.slices(since_ms=cutoff_us // 1000)[0]
    slices_to_drop = [start for start in slices if start < boundary_slice]
    slices_to_rewrite = (
        []
        if store.read([boundary_slice]).filter(is_expired).isEmpty()
        else [boundary_slice]
    )
    if slices_to_drop or slices_to_rewrite:
        store.replace(
            slices_to_drop + slices_to_rewrite,
            store.read(slices_to_rewrite).filter(~is_expired),
        )
