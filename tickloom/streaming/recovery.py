"""Recovery drill that verifies, on a cluster's own storage, that the ticker ingest recovers from a crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sinks.append import Commit
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.ingest import HistoryIngest, TickerIngest


class _CrashingIngest(TickerIngest):
    """Fails after writing a batch but before committing it to the checkpoint."""

    crashed = False

    def store(self, batch: DataFrame, commit: Commit) -> None:
        super().store(batch, commit)
        self.crashed = True
        raise InterruptedError("planned stop of the recovery drill")


def run_recovery_drill(records: DataFrame, base_path: str) -> TickerIngest:
    """Ingest the earlier half of ``records`` and crash, resume with the rest, and restart once more."""
    spark = records.sparkSession
    topic = ParquetTopic(f"{base_path}/topic")
    job_paths = (f"{base_path}/output", f"{base_path}/checkpoint")
    appended_us = F.unix_micros("appended_at")
    is_first_half = (
        2 * appended_us
        <= records.select(F.min(appended_us) + F.max(appended_us)).scalar()
    )

    topic.publish(records.filter(is_first_half))
    first_run = _CrashingIngest(spark, *job_paths)
    try:
        first_run.run(topic.stream(spark))
    except StreamingQueryException:
        if not first_run.crashed:
            raise

    topic.publish(records.filter(~is_first_half))
    TickerIngest(spark, *job_paths).run(topic.stream(spark))
    return TickerIngest(spark, *job_paths).run(topic.stream(spark))


def summarize_ingested_offsets(ingest: HistoryIngest) -> DataFrame:
    """Return the stored and rejected record counts and the offset range for each topic partition."""
    stored = ingest.history().select(
        "partition_id", "log_offset", F.lit(True).alias("is_stored")
    )
    rejected = ingest.quarantine().select(
        "partition_id", "log_offset", F.lit(False).alias("is_stored")
    )
    return (
        stored.unionByName(rejected)
        .groupBy("partition_id")
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("rejected"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )
