import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tickloom.sinks.folders import ReplaceableFolder, publish_snapshot, replaced_copies


def test_publish_exposes_latest_snapshot_and_archives_previous_ones(spark, tmp_path):
    path = str(tmp_path / "report")
    for run in range(3):
        publish_snapshot(spark.range(run, run + 1), path)
    assert collect_tuples(spark.read.parquet(path)) == [(2,)]
    assert collect_tuples(
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
    ) == [(2,)]
    assert sorted(
        collect_tuples(spark.read.parquet(*replaced_copies(spark, path)))
    ) == [(0,), (1,)]


def test_repeated_replace_by_same_writer_leaves_no_extra_directories(spark, tmp_path):
    folder = ReplaceableFolder(spark, str(tmp_path / "panel"))
    for refresh in range(3):
        assert collect_tuples(folder.replace(spark.range(refresh, refresh + 1))) == [
            (refresh,)
        ]
    assert [path.name for path in tmp_path.iterdir()] == ["panel"]


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    path = str(tmp_path / "report")
    publish_snapshot(spark.range(1), path)
    with pytest.raises(SparkRuntimeException, match="planned failure"):
        publish_snapshot(
            spark.range(3).select(
                F.raise_error("planned failure").cast("long").alias("id")
            ),
            path,
        )
    assert collect_tuples(spark.read.parquet(path)) == [(0,)]
    assert [path.name for path in tmp_path.iterdir()] == ["report"]


def test_publish_rejects_path_with_unrelated_data(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            publish_snapshot(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
