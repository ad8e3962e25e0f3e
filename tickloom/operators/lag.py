"""Consumer group lag and retention headroom."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_US
from tickloom.operators.asof import asof_join
from tickloom.operators.lookups import lookup_join

LAG_LIMIT = 1000

GROUP_KEY = ("site_id", "group_name")
GROUP_PARTITION_KEY = (*GROUP_KEY, "topic", "partition_id")


def deduplicate_commits(commits: DataFrame) -> DataFrame:
    """Keep the highest committed offset per group, partition and commit timestamp."""
    valid = commits.filter(F.col("committed_offset").isNotNull())
    return valid.groupBy(*GROUP_PARTITION_KEY, "committed_at").agg(
        F.max("committed_offset").alias("committed_offset")
    )


def get_group_offsets(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per partition poll and subscribed group, with the ``committed_offset`` as of that poll.

    A group counts as subscribed from its first commit on the topic. The latest commit at or before the poll
    is used, even after an offset rewind; the offset is null if the group has not yet committed in that partition.
    """
    polls = offsets.filter(F.col("end_offset").isNotNull()).distinct()
    subscriptions = (
        commits.filter(F.col("committed_offset").isNotNull())
        .groupBy(*GROUP_KEY, "topic")
        .agg(F.min("committed_at").alias("followed_since"))
    )
    group_polls = lookup_join(
        polls, subscriptions, ["site_id", "topic"], spread=["polled_at"], how="inner"
    )
    subscribed_polls = group_polls.filter(F.col("polled_at") >= F.col("followed_since"))
    return asof_join(
        subscribed_polls.drop("followed_since"),
        deduplicate_commits(commits),
        GROUP_PARTITION_KEY,
        F.unix_micros("polled_at"),
        F.unix_micros("committed_at"),
        HOUR_US,
    )


def consumer_lag(
    offsets: DataFrame, commits: DataFrame, limit: int = LAG_LIMIT
) -> DataFrame:
    """Compute each group's lag, in messages, at every poll of its site's end offsets.

    For partitions without a commit, lag is measured from the earliest retained offset.
    """
    partition_lag = F.greatest(
        F.col("end_offset") - F.coalesce("committed_offset", "begin_offset"), F.lit(0)
    )
    return (
        get_group_offsets(offsets, commits)
        .groupBy(*GROUP_KEY, "polled_at")
        .agg(
            F.sum(partition_lag).alias("lag"),
            F.count("*").alias("num_partitions"),
            F.count_if(F.col("committed_offset").isNull()).alias("uncommitted"),
        )
        .withColumn("breach", F.col("lag") > limit)
    )


def compute_retention_headroom(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute how close each group came to losing records to broker retention, per partition.

    Headroom is the committed offset minus the earliest retained offset. A negative value means that many
    records expired unread; streams that tolerate data loss skip them silently.
    """
    headroom = F.col("committed_offset") - F.col("begin_offset")
    min_headroom = F.min(F.struct(headroom.alias("headroom"), "polled_at"))
    return (
        get_group_offsets(offsets, commits)
        .filter(F.col("committed_offset").isNotNull())
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            F.count("*").alias("num_polls"),
            min_headroom["headroom"].alias("least_headroom"),
            min_headroom["polled_at"].alias("least_at"),
            F.count_if(headroom < 0).alias("overtaken_polls"),
        )
    )
