from types import SimpleNamespace

import pytest

from tickloom.session import (
    cut_lineage,
    run_concurrently,
    scratch_scope,
    get_shared_dir,
    materialize_result,
)
from tickloom.sources.storage import Location


def test_cut_lineage_writes_to_configured_checkpoint_dir(spark):
    files = cut_lineage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_materialize_result_deletes_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.extend(
            run_concurrently(spark, [lambda: cut_lineage(spark.range(3))] * 2)
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    def exists_on_disk(df) -> bool:
        return Location(spark, df.inputFiles()[0]).exists()

    with scratch_scope():
        result = materialize_result(build_result)
        assert result.count() == 6 and not any(map(exists_on_disk, intermediate_dfs))
    assert not exists_on_disk(result)
