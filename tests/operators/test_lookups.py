import pytest
from pyspark.sql import functions as F

from tests.support import assert_results_equal, get_physical_plan
from tickloom.operators.lookups import BROADCAST_SETTING, lookup_join


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(100_000, True), (5000, False)])
def test_broadcasts_lookup_within_limit_and_salts_hot_keys_otherwise(
    spark, how, limit, is_broadcast
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 50 != 1, F.col("id") % 20
    )
    left_df = session.range(600).select(
        "id", join_key.alias("key"), F.lit("own").alias("lookup_salt")
    )
    lookup_df = session.range(10).select(
        F.col("id").alias("key"),
        F.repeat(F.col("id").cast("string"), 1000).alias("fact"),
    )

    joined_df = lookup_join(left_df, lookup_df, ["key"], spread=["id"], how=how)
    plan = get_physical_plan(joined_df)
    assert ("BroadcastHashJoin" in plan, "lookup_salt_" in plan) == (
        is_broadcast,
        not is_broadcast,
    )
    assert_results_equal(joined_df, left_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_unsalted_join_scans_left_side_once(spark, how):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = session.range(600)
    lookup_df = session.range(10).withColumn("fact", F.col("id") * 2)

    joined_df = lookup_join(left_df, lookup_df, ["id"], how=how)
    plan = get_physical_plan(joined_df, "simple")
    assert plan.count("Range (0, 600") == 1 and "Broadcast" not in plan
    assert_results_equal(joined_df, left_df.join(lookup_df, "id", how))
