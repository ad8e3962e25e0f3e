import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    in_order,
    random_text,
    table,
    collect_sorted_tuples,
    with_extra_columns,
)
from tickloom.llm.sharding import (
    assign_shards,
    categorical_dimension,
    add_size_and_checksum,
)

POINT_SCHEMA = "doc_id long, text string, x double, y double"


def group_by_shard(df) -> dict[int, list]:
    """Collect rows by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def brute_force_shards(
    rows: list[tuple], n_shards: int, first_shard: int, spans: list[float]
) -> list[tuple]:
    if n_shards == 1:
        return [(row[0], first_shard) for row in rows]
    widths = [
        (max(r[axis] for r in rows) - min(r[axis] for r in rows)) / span
        for axis, span in zip((2, 3), spans)
    ]
    sorted_rows = sorted(rows, key=lambda row: row[2 + widths.index(max(widths))])
    sizes = [len(row[1]) + 1 for row in sorted_rows]
    n_left = n_shards // 2
    split_index = min(
        range(len(rows) + 1),
        key=lambda count: abs(sum(sizes[:count]) - sum(sizes) * n_left / n_shards),
    )
    left_assignments = brute_force_shards(
        sorted_rows[:split_index], n_left, first_shard, spans
    )
    return left_assignments + brute_force_shards(
        sorted_rows[split_index:], n_shards - n_left, first_shard + n_left, spans
    )


def test_shards_match_exact_weighted_median_splits(spark):
    rng = random.Random(2)
    xs = rng.sample(range(1000), 300)
    ys = rng.sample(range(1000), 300)
    rows = [
        (n, "t" * rng.randint(50, 400), xs[n] * 50.0, ys[n] / 7) for n in range(300)
    ]
    total_bytes = sum(len(row[1]) + 1 for row in rows)
    sharded_df = assign_shards(
        add_size_and_checksum(table(spark, rows, POINT_SCHEMA)),
        [F.col("x"), F.col("y")],
        target_bytes=total_bytes // 7 + 1,
    )
    spans = [(max(xs) - min(xs)) * 50.0, max(ys) / 7 - min(ys) / 7]
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == in_order(
        brute_force_shards(rows, 7, 0, spans)
    )


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    texts = [random_text(0)] * 1500 + [
        random_text(1 + n // 3, 10 + n // 3 % 90) for n in range(3000)
    ]
    documents = add_size_and_checksum(table(spark, enumerate(texts)))
    dimensions = [categorical_dimension(F.lit("one source")), F.log("size")]
    sharded_df = assign_shards(documents, dimensions, shards=4)
    shards = group_by_shard(sharded_df)
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(4)]
    assert max(sizes) < 1.06 * min(sizes)
    assert (
        len(
            {
                (row.text, row.shard)
                for shard_rows in shards.values()
                for row in shard_rows
                if row.text != random_text(0)
            }
        )
        == 1000
    )
    assert collect_sorted_tuples(
        assign_shards(documents.repartition(5), dimensions, shards=4)
    ) == collect_sorted_tuples(sharded_df)


def test_handles_edge_cases_and_more_shards_than_rows(spark):
    coordinates = [None, float("nan"), float("inf"), -1e300, 0.0, 1.0, 1.0]
    rows = [
        (n, text, x, None)
        for n, (text, x) in enumerate(zip(EDGE_CASE_TEXTS, coordinates))
    ]
    rows += [(None, "z" * 500_000, 2.0, None)] * 2
    documents = add_size_and_checksum(
        with_extra_columns(
            table(spark, rows, POINT_SCHEMA),
            "shard",
            "size",
            "key",
            "count",
            "shard_point",
        )
    )
    shards = group_by_shard(
        assign_shards(documents, [F.col("x"), categorical_dimension("y")], shards=11)
    )
    actual = [
        (row.doc_id, row.size, row.shard_point)
        for shard_rows in shards.values()
        for row in shard_rows
    ]
    assert set(shards) < set(range(11))
    assert in_order(actual) == in_order(
        (row[0], len((row[1] or "").encode()) + 1, "shard_point") for row in rows
    )


def test_handles_empty_input_and_single_shard(spark):
    assert (
        assign_shards(add_size_and_checksum(table(spark, [])), [F.col("size")])
        .select("shard", "slot")
        .isEmpty()
    )
    assert list(
        group_by_shard(
            assign_shards(
                add_size_and_checksum(table(spark, [(1, "a"), (2, "b")])),
                [F.col("size")],
            )
        )
    ) == [0]
