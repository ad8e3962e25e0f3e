"""End-to-end CLI tests that chain the commands: feed frames to topics to histories to downstream jobs."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import assert_results_equal, expected, collect_tuples
from tickloom.cli.main import main
from tickloom.datasets import TICKS
from tickloom.functions.labels import selector
from tickloom.metrics import MESSAGES_SENT
from tickloom.plans.registry import all_plans
from tickloom.sinks.tables import read_table_or_parquet
from tickloom.sources.tables import table_path


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def run(spark):
    def run_command(*args, **options):
        option_pairs = [
            (f"--{name.replace('_', '-')}", value) for name, value in options.items()
        ]
        main(
            [
                str(arg)
                for arg in (*args, *(token for pair in option_pairs for token in pair))
            ],
            spark,
        )

    return run_command


@pytest.fixture(scope="module")
def topics(run, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("producer")
    topic_paths = {"ticker_topic": root / "ticks", "kline_topic": root / "candles"}
    frames_path = table_path(data_dir, "feed_frames")
    run(
        "produce",
        feed_frames=frames_path,
        output=root,
        checkpoint=root / "progress",
        **topic_paths,
    )
    return topic_paths


@pytest.fixture(scope="module")
def histories(run, topics, tmp_path_factory):
    root = tmp_path_factory.mktemp("ingest")
    run("ingest", output=root / "store", checkpoint=root / "progress", **topics)
    return {
        "ticker_history": root / "store" / "ticker",
        "kline_history": root / "store" / "kline",
    }


def test_reports_on_compacted_history(spark, run, histories, tmp_path):
    shutil.copytree(histories["ticker_history"], tmp_path / "ticker")
    run(
        "compact",
        "ticker",
        history=tmp_path / "ticker",
        quarantine=tmp_path / "keyless",
    )
    run(
        "reports",
        ticker_history=tmp_path / "ticker",
        kline_history=histories["kline_history"],
        output=tmp_path,
    )
    run("show", tmp_path / "daily_price_stats", save=tmp_path / "exported")
    tick_count = (
        spark.read.parquet(str(tmp_path / "exported"))
        .groupBy()
        .sum("num_ticks")
        .first()[0]
    )
    assert (
        tick_count
        == spark.read.parquet(str(histories["ticker_history"]))
        .select(*TICKS.key)
        .distinct()
        .count()
    )


def test_sql_on_ingested_history(spark, run, data_dir, histories, tmp_path):
    statement = "SELECT par, fecha, count_if(alerta_pump_dump) AS num_alerts FROM ticker GROUP BY ALL"
    run("sql", statement, save=tmp_path / "result", **histories)
    expected_table = expected(data_dir, "feed_to_daily_stats").select(
        ["par", "fecha", "num_alerts"]
    )
    assert_results_equal(spark.read.parquet(str(tmp_path / "result")), expected_table)


def test_register_accepts_relative_history_path(spark, run, histories):
    run(
        "register",
        "kline",
        history=os.path.relpath(histories["kline_history"]),
        table="registered_candles",
    )
    assert (
        spark.table("registered_candles").count()
        == spark.read.parquet(str(histories["kline_history"])).count()
        > 0
    )


def test_producer_and_ingest_metrics_report_same_message_count(
    spark, run, topics, histories, tmp_path
):
    samples_glob = topics["ticker_topic"].parent.parent / "producer*" / "metric_samples"
    run(
        "ingest-metrics",
        metric_samples=samples_glob,
        output=tmp_path,
        checkpoint=tmp_path / "progress",
    )
    counters = read_table_or_parquet(spark, f"{tmp_path}/metric_store").filter(
        selector(MESSAGES_SENT)
    )
    run(
        "query",
        "microbatch_health",
        data=histories["ticker_history"].parent,
        save=tmp_path / "health",
    )
    ingested_count = (
        spark.read.parquet(str(tmp_path / "health"))
        .groupBy()
        .sum("total_rows")
        .first()[0]
    )
    assert ingested_count == counters.groupBy().sum("value").first()[0] > 0


def test_backfill_from_republished_history_inserts_no_rows(
    run, histories, tmp_path, capsys
):
    history = histories["ticker_history"]
    run("republish", "ticker", history=history, topic=tmp_path / "topic")
    run(
        "backfill",
        "ticker",
        topic=tmp_path / "topic",
        history=history,
        quarantine=tmp_path / "quarantine",
    )
    run("quality", output=tmp_path / "failing", **histories)
    stdout = capsys.readouterr().out
    assert "inserted 0 rows" in stdout and stdout.count("repeated_row") == 2


def test_stream_runs_multiple_jobs_with_seed_data(spark, run, data_dir, tmp_path):
    inputs = {
        name: table_path(data_dir, name)
        for name in ("ticker_topic", "kline_topic", "kline_history")
    }
    run(
        "stream",
        "job_metrics",
        "candles",
        output=tmp_path,
        checkpoint=tmp_path / "progress",
        **inputs,
    )
    totals = read_table_or_parquet(spark, f"{tmp_path}/job_metrics/pair_totals").drop(
        "quote"
    )
    assert_results_equal(totals, expected(data_dir, "stream_job_metrics"))
    assert_results_equal(
        read_table_or_parquet(spark, f"{tmp_path}/candles/candles").drop("ts_iso"),
        expected(data_dir, "candle_upsert"),
    )


def test_exported_metrics_can_be_ingested_and_shown_on_dashboards(
    spark, run, data_dir, topics, tmp_path
):
    run(
        "export-metrics",
        metric_samples=table_path(data_dir, "metric_samples"),
        output=tmp_path / "text",
    )
    run(
        "ingest-metrics",
        "--text",
        metric_samples=tmp_path / "text",
        output=tmp_path,
        checkpoint=tmp_path / "progress",
    )
    dashboard_options = {
        "metric_samples": tmp_path / "metric_store",
        "now": "2025-03-03T00:02",
    }
    run("infra-dashboard", output=tmp_path / "infra", **dashboard_options)
    run(
        "market-dashboard",
        output=tmp_path / "market",
        pairs="korusdx,velusdx",
        **dashboard_options,
        **topics,
    )
    dashboards_df = read_table_or_parquet(spark, f"{tmp_path}/infra").union(
        read_table_or_parquet(spark, f"{tmp_path}/market")
    )
    populated_df = dashboards_df.dropna(subset="value").select("panel")
    assert {"container_mb", "price_korusdx", "sma_5m"} <= {
        panel for (panel,) in collect_tuples(populated_df)
    }


def test_reprocessing_twice_leaves_one_unreferenced_directory(
    run, data_dir, tmp_path, capsys
):
    for _ in range(2):
        run(
            "reprocess",
            "kline",
            feed_frames=table_path(data_dir, "feed_frames"),
            output=tmp_path,
        )
    run("unreferenced", tmp_path / "kline")
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_training_writes_model_artifacts_to_output_directory(run, data_dir, tmp_path):
    run(
        "train-jumps",
        kline_history=table_path(data_dir, "kline_history"),
        output=tmp_path,
    )
    run(
        "train-regimes",
        ticker_history=table_path(data_dir, "ticker_history"),
        output=tmp_path,
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "model",
        "quality",
        "scores",
        "scaling",
        "centres",
        "hours",
    }


def test_queries_are_listed_and_run(run, data_dir, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_plans()
    )
    run("query", "latest_quotes", data=data_dir, rows=100)
    assert "KORUSDX" in capsys.readouterr().out


def test_show_reports_empty_output(run, tmp_path, capsys):
    run("show", tmp_path)
    assert "holds no rows yet" in capsys.readouterr().out


def test_missing_input_is_reported_before_any_job_starts(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "stream",
            "sma",
            "gauges",
            ticker_topic=tmp_path,
            output=tmp_path / "out",
            checkpoint=tmp_path / "progress",
        )
    assert "these jobs need --kline-topic" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_package_runs_as_module():
    root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-m", "tickloom", "list"],
        cwd=root,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0 and "daily_price_stats" in result.stdout
