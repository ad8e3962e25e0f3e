"""Tests for decoding feed frames and topic messages. Malformed inputs are deliberately corrupted."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MIDNIGHT_MS,
    make_df,
    timestamp_at,
    make_tick,
    make_topic_record,
    collect_tuples,
)
from tickloom.datasets import DATASETS
from tickloom.functions.market import has_pair
from tickloom.operators import frames, messages
from tickloom.operators.moves import alert_lines
from tickloom.operators.watchlists import parse_watchlist
from tickloom.schemas import FEED_FRAME, KLINE, TICKER, TICKER_HISTORY, TOPIC_RECORD
from tickloom.sources.tables import read_table

TICK_EVENT = {
    "e": "24hrMiniTicker",
    "E": MIDNIGHT_MS,
    "s": "ab/c",
    "c": "110",
    "o": "100",
    "v": 1.8e-05,
}
CANDLE_EVENT = {
    "e": "kline",
    "s": "AB",
    "k": {"t": 60_000, "T": 119_999, "c": "2.5", "v": "3", "V": "n/a"},
}


def classify_payloads(spark, *payloads, pairs=None):
    texts = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    rows = [
        {"frame_id": n, "received_at": timestamp_at(1.0009), "payload": text}
        for n, text in enumerate(texts)
    ]
    return frames.classify_frames(make_df(spark, FEED_FRAME, rows), pairs)


def test_classify_frames_assigns_first_matching_outcome(spark):
    cases = [
        ({"stream": "s", "data": TICK_EVENT}, "sent"),
        (CANDLE_EVENT, "sent"),
        ({**CANDLE_EVENT, "k": None, "c": "n/a"}, "sent"),
        (json.dumps(TICK_EVENT)[:-1], "bad_json"),
        (json.dumps(TICK_EVENT) + " trailing", "bad_json"),
        ('{"e":"kline","s":"A"},"x":1', "bad_json"),
        ('{"e":"kline","s":"A"},{}', "bad_json"),
        ('{"e":"kline","s":"A"}]', "bad_json"),
        ('{"e":"kline","s":"A","x":1,"x":2}', "sent"),
        ("", "bad_json"),
        ("[{}]", "bad_json"),
        ({**TICK_EVENT, "data": None}, "bad_json"),
        ({"data": json.dumps(TICK_EVENT)}, "bad_json"),
        ({}, "ignored"),
        ({**CANDLE_EVENT, "e": "Kline", "s": ""}, "ignored"),
        ({**TICK_EVENT, "s": "", "c": "n/a"}, "no_pair"),
        ({**TICK_EVENT, "P": None}, "bad_number"),
        ({**TICK_EVENT, "E": "soon"}, "bad_number"),
        ({**CANDLE_EVENT, "k": {"h": "1,5"}}, "bad_number"),
    ]
    outcomes_df = classify_payloads(
        spark, *(payload for payload, _ in cases), None
    ).select("outcome")
    assert collect_tuples(outcomes_df) == [(outcome,) for _, outcome in cases]


def test_ticks_default_missing_fields_to_zero_and_derive_change_pct(spark):
    events = (TICK_EVENT, {**TICK_EVENT, "P": "-4"}, {**TICK_EVENT, "o": 0})
    ticks_df = frames.frame_ticks(classify_payloads(spark, *events))
    assert collect_tuples(
        ticks_df.select(
            "par", "high", "volumen", "timestamp", "cambio_pct", "cambio_pct_filled"
        )
    ) == [
        ("AB/C", 0.0, 1.8e-05, MIDNIGHT_MS, 0.0, 10.0),
        ("AB/C", 0.0, 1.8e-05, MIDNIGHT_MS, -4.0, -4.0),
        ("AB/C", 0.0, 1.8e-05, MIDNIGHT_MS, 0.0, None),
    ]


def test_candle_field_names_are_case_sensitive(spark):
    candles_df = frames.frame_candles(classify_payloads(spark, CANDLE_EVENT)).select(
        *KLINE.names
    )
    received_at = (MIDNIGHT_MS + 1000, "2025-03-01T00:00:01.000900+00:00")
    assert collect_tuples(candles_df) == [
        (
            "kline",
            "AB",
            None,
            60_000,
            119_999,
            0.0,
            0.0,
            0.0,
            2.5,
            3.0,
            False,
            0,
            *received_at,
        )
    ]


@pytest.mark.parametrize(
    ("watchlist", "outcomes"),
    [(" Ab/c,\t,zz\n", ["sent", "unwatched"]), ("", ["unwatched", "unwatched"])],
)
def test_watchlist_filters_pairs(spark, watchlist, outcomes):
    result_df = classify_payloads(
        spark, TICK_EVENT, CANDLE_EVENT, pairs=parse_watchlist(watchlist)
    ).select("outcome")
    assert [outcome for (outcome,) in collect_tuples(result_df)] == outcomes


def test_rejected_records_keep_raw_value_and_reason(spark):
    cases = [
        (None, "bad_json"),
        (b'{"par": "A", "precio": 1', "bad_json"),
        (b'{"par": "A"}{"par": "B"}', "bad_json"),
        (b'[{"par": "A"}]', "bad_json"),
        (b'{"par":"A","timestamp":1},"x":1', "bad_json"),
        (b'{"par": "A"},{"par": "B"}', "bad_json"),
        (b'{"par": "A"},1', "bad_json"),
        (b'1,{"par": "A"}', "bad_json"),
        (b'{"par": "A"}]', "bad_json"),
        (b'{"par": "\xff"}', "bad_json"),
        (b'{"PAR": "A"}', "no_pair"),
        (b'{"par": ""}', "no_pair"),
    ]
    records_df = make_df(
        spark,
        TOPIC_RECORD,
        [make_topic_record(n, value) for n, (value, _) in enumerate(cases)],
    )
    assert (
        collect_tuples(
            messages.rejected(messages.decode(records_df, TICKER)).select(
                "msg_value", "reason"
            )
        )
        == cases
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    message = {
        "precio": "2.5",
        "extra": {"par": [1]},
        "open": [1],
        "timestamp": "7",
        "low": 1,
        "par": "A",
    }
    decoded_df = messages.filter_valid_messages(
        messages.decode(
            make_df(spark, TOPIC_RECORD, [make_topic_record(0, message)]), TICKER
        )
    )
    assert collect_tuples(
        decoded_df.select("par", "precio", "open", "timestamp", "low")
    ) == [("A", None, None, None, 1.0)]


def test_pair_prefilter_keeps_json_escaped_pairs(spark):
    values = [b'{"par": "A/B"}', b'{"par": "A\\/B"}', b'{"par": "C"}', None]
    records_df = make_df(
        spark,
        TOPIC_RECORD,
        [make_topic_record(n, value) for n, value in enumerate(values)],
    )
    assert collect_tuples(
        messages.prefilter_by_pairs(records_df, ["A/B"]).select("log_offset")
    ) == [(0,), (1,)]


@pytest.mark.parametrize("dataset", DATASETS.values(), ids=list(DATASETS))
def test_encoding_round_trips_exactly(spark, rough_dir, dataset):
    source_df = (
        read_table(spark, rough_dir, f"{dataset.name}_history")
        .filter(has_pair())
        .select(*dataset.message.names)
    )
    records_df = messages.encode(
        source_df, dataset, F.monotonically_increasing_id(), F.current_timestamp()
    )
    decoded_df = messages.filter_valid_messages(
        messages.decode(records_df, dataset.message)
    ).select(*source_df.columns)
    assert collect_tuples(decoded_df) == collect_tuples(source_df)


def test_alert_lines_round_half_away_from_zero(spark):
    rows = [
        make_tick(0, cambio_pct=change)
        for change in (3.005, -3.2, 12345.675, 3.0, None)
    ]
    lines_df = alert_lines(make_df(spark, TICKER_HISTORY, rows)).select("message")
    expected = [
        "ALERTA PUMP en A: 3.01%",
        "ALERTA DUMP en A: -3.20%",
        "ALERTA PUMP en A: 12345.68%",
    ]
    assert [line for (line,) in collect_tuples(lines_df)] == expected
