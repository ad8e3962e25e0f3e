"""Parse and summarise watchlists: comma-separated trading pairs entered in a producer's config."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import upper_case
from tickloom.functions.market import is_pump_or_dump

_WHITESPACE = " \t\r\n"


def parse_watchlist(text: str) -> list[str]:
    """Return the distinct entries of a watchlist, trimmed, upper-cased and sorted."""
    return sorted(
        {entry.strip(_WHITESPACE).upper() for entry in text.split(",")} - {""}
    )


def explode_watchlists(watchlists_df: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct entry, with the trimmed, upper-cased entry in ``par``."""
    raw_entries_df = watchlists_df.select(
        "list_id", F.explode(F.split("pairs", ",")).alias("entry")
    )
    entries_df = raw_entries_df.select(
        "list_id", upper_case(F.btrim("entry", F.lit(_WHITESPACE))).alias("par")
    )
    return entries_df.filter(F.col("par") != "").distinct()


def summarise_watchlist_activity(
    watchlists_df: DataFrame, ticks_df: DataFrame
) -> DataFrame:
    """Return the tick count, alert count and latest timestamp for each watchlist entry.

    Ticks are aggregated per pair before the case-insensitive join. Unmatched entries have counts of 0.
    """
    raw_pair_stats_df = ticks_df.groupBy("par").agg(
        F.count("*").alias("num_ticks"),
        F.count_if(is_pump_or_dump()).alias("num_alerts"),
        F.max("timestamp").alias("last_timestamp"),
    )
    pair_stats_df = raw_pair_stats_df.groupBy(upper_case("par").alias("par")).agg(
        F.sum("num_ticks").alias("num_ticks"),
        F.sum("num_alerts").alias("num_alerts"),
        F.max("last_timestamp").alias("last_timestamp"),
    )
    activity_df = (
        explode_watchlists(watchlists_df)
        .join(pair_stats_df, "par", "left")
        .fillna(0, ["num_ticks", "num_alerts"])
    )
    return activity_df.select("list_id", *pair_stats_df.columns)
