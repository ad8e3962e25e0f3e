"""Generate small synthetic test tables that are far dirtier than real data.

They contain nulls in every nullable column, duplicates and conflicting versions, values exactly on
thresholds, candles not aligned to the minute, long gaps, and timestamps on both sides of hour and day boundaries.
"""

import json
import random

from tests.support import MIDNIGHT_MS, timestamp_at
from tickloom import metrics

PAIRS = ["KORUSDX", "VELUSDX", "korusdx", "A/B", "007", "ÑU:%2F", " "]

# Deliberately corrupted messages.
MALFORMED_JSON = [
    "",
    "ping",
    "[1]",
    "null",
    '{"par": "A", "precio": 1',
    '{"par": "A"} x',
    "{'par': 'A'}",
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    candles = _generate_candles(rng)
    offsets, commits = _generate_broker_state(rng)
    return {
        "feed_frames": _generate_frames(rng),
        "ticker_topic": _topic(
            rng, rng.sample(ticks, len(ticks) // 2) + _generate_ticks(rng)
        ),
        "kline_topic": _topic(
            rng, rng.sample(candles, len(candles) // 2) + _generate_candles(rng)
        ),
        "ticker_history": _history(rng, ticks),
        "kline_history": _history(rng, candles),
        "metric_samples": _generate_samples(rng),
        "send_log": _generate_sends(rng),
        "batch_log": _generate_batches(rng),
        "log_offsets": offsets,
        "group_commits": commits,
        "watchlists": [
            {"list_id": list_id, "pairs": pairs}
            for list_id, pairs in enumerate(
                [None, "", " korusdx,\tKORUSDX\n,,a/b", "ñu:%2f;007", "ñu:%2f,NONE"]
            )
        ],
    }


def _inject_nulls(rng: random.Random, row: dict, probability: float = 0.01) -> dict:
    return {
        name: None if rng.random() < probability else value
        for name, value in row.items()
    }


def _random_receipt_time(rng: random.Random, event_ms: int) -> str:
    delay_ms = rng.choice([-500, 0, 60_000, 60_001, rng.uniform(0, 200_000)])
    return timestamp_at((event_ms + delay_ms - MIDNIGHT_MS) / 1000).isoformat()


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for pair in [*PAIRS, ""]:
        event_ms = MIDNIGHT_MS - 1_200_000
        price = rng.choice([0.00001, 1.0, 9000.0])
        change_pct = 0.0
        open_price = price
        for _ in range(rng.randint(60, 160)):
            event_ms += rng.choices(
                [1, 10_000, 29_999, 120_000, 120_001, 300_000, 5_000_000],
                [9, 60, 9, 2, 2, 2, 1],
            )[0]
            price *= rng.choice([1, 1, 1.00001, 0.9999, 1.03, 0.96])
            change_pct = rng.choice(
                [change_pct] * 9 + [0.0, 3.0, -3.0, 3.005, -4.125, 1234.5]
            )
            for version in range(rng.choice([1] * 8 + [2, 3])):
                tick = {
                    "tipo": "ticker",
                    "par": pair,
                    "precio": (
                        0.0 if rng.random() < 0.02 else price * (1 + version / 100)
                    ),
                    "open": open_price,
                    "high": price * 1.005,
                    "low": price * 0.9,
                    "volumen": 5.0 if pair == "007" else rng.uniform(-1, 100),
                    "volumen_q": rng.uniform(0, 100),
                    "cambio_pct": change_pct,
                    "timestamp": event_ms,
                    "ts_iso": rng.choice(
                        [_random_receipt_time(rng, event_ms)] * 20
                        + ["2025-02-30T00:00:00+00:00", "2025-03-01"]
                    ),
                }
                rows.append(_inject_nulls(rng, tick))
    return rows


def _generate_candles(rng: random.Random) -> list[dict]:
    market_returns = {minute: rng.gauss(0, 0.02) for minute in range(-60, 20_000)}
    rows = []
    for pair in [*PAIRS, ""]:
        minute, close_price = -40, rng.choice([0.00001, 1.0, 9000.0])
        for _ in range(rng.randint(90, 130)):
            minute += rng.choices([1, 2, 7, 1440], [200, 4, 2, 1])[0]
            pair_return = (
                0
                if pair == "007"
                else market_returns[minute] + rng.gauss(0, 0.003 * len(pair))
            )
            open_price = close_price
            close_price = close_price * (1 + pair_return)
            open_time = (
                MIDNIGHT_MS + minute * 60_000 + (30_000 if rng.random() < 0.04 else 0)
            )
            for version in range(rng.choice([1] * 5 + [2, 3])):
                event_ms = open_time + 60_000 + rng.choice([0, 0, 700])
                candle = {
                    "tipo": "kline",
                    "par": pair,
                    "intervalo": "5m" if rng.random() < 0.01 else "1m",
                    "open_time": open_time,
                    "close_time": open_time + 59_999,
                    "open": open_price,
                    "high": max(open_price, close_price),
                    "low": min(open_price, close_price),
                    "close": (
                        0.0
                        if rng.random() < 0.01
                        else close_price * (1 + pair_return * version / 10)
                    ),
                    "volumen": rng.choice([0.0, rng.uniform(0, 50)]),
                    "cerrada": rng.random() < 0.95,
                    "num_trades": rng.randint(0, 9),
                    "timestamp": event_ms,
                    "ts_iso": _random_receipt_time(rng, event_ms),
                }
                rows.append(_inject_nulls(rng, candle))
    return rows


def _history(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = []
    for message in messages:
        date = timestamp_at(
            ((message["timestamp"] or MIDNIGHT_MS) - MIDNIGHT_MS) / 1000
        ).date()
        row = {
            **message,
            "fecha": rng.choice([date] * 50 + [None, timestamp_at(-1).date()]),
        }
        rows += [row] * rng.choices([1, 2, 45], [200, 10, 1])[0]
    return rng.sample(rows, len(rows))


def _topic(rng: random.Random, messages: list[dict]) -> list[dict]:
    arrivals = []
    for message in messages + rng.sample(messages, 40):
        delay_ms = rng.choices(
            [0, -45_000, 60_000, 60_001, 4_000_000], [30, 2, 2, 1, 1]
        )[0]
        quoted_floats = {
            name: str(value)
            for name, value in message.items()
            if type(value) is float and rng.random() < 0.01
        }
        payload = (
            rng.choice(MALFORMED_JSON)
            if rng.random() < 0.03
            else json.dumps({**message, **quoted_floats})
        )
        value = rng.choices([payload.encode(), None, b'{"par": "\xff"}'], [200, 1, 1])[
            0
        ]
        arrivals.append(((message["timestamp"] or MIDNIGHT_MS) + delay_ms, value))
    offsets, records = [16_000, 2**32 - 300], []
    for appended_ms, value in sorted(arrivals, key=lambda arrival: arrival[0]):
        partition = rng.randrange(2)
        offsets[partition] += rng.choices([1, 2, 50_000], [300, 3, 1])[0]
        position = {
            "partition_id": partition,
            "log_offset": offsets[partition],
            "topic": "rough",
        }
        message = {
            "msg_key": (
                None if appended_ms % 11 == 0 else PAIRS[appended_ms % 7].encode()
            ),
            "msg_value": value,
        }
        records.append(
            {
                **position,
                "appended_at": timestamp_at((appended_ms - MIDNIGHT_MS) / 1000),
                **message,
            }
        )
    return records


def _generate_frames(rng: random.Random) -> list[dict]:
    def generate_numeric_fields(names: str) -> dict:
        values = [
            "1.50",
            "0",
            "-4.2",
            7,
            1.8e-05,
            "2e3",
            None,
            "n/a",
            "1,5",
            "",
            "NaN",
            True,
        ]
        weights = [60, 9, 9, 9, 9, 9, 1, 1, 1, 1, 1, 1]
        return {
            name: rng.choices(values, weights)[0]
            for name in names
            if rng.random() < 0.9
        }

    rows = []
    for frame_id in range(500):
        event_ms = MIDNIGHT_MS + (frame_id - 250) * 1000
        candle = {
            "t": event_ms,
            "T": event_ms + 59_999,
            "i": "1m",
            "n": 3,
            "x": True,
            **generate_numeric_fields("ohlcvV"),
        }
        event = {
            "e": rng.choices(
                ["24hrMiniTicker", "kline", "24hrminiticker", None], [9, 9, 1, 1]
            )[0],
            "E": rng.choices([event_ms, str(event_ms), None, "soon"], [40, 4, 1, 1])[0],
            "s": rng.choice([*PAIRS * 3, "", None]),
            "k": rng.choices([candle, {}, None], [20, 1, 1])[0],
            **generate_numeric_fields("cohlvqP"),
        }
        event = {name: value for name, value in event.items() if rng.random() < 0.95}
        payload_variants = [
            {"stream": "s", "data": event},
            event,
            {**event, "data": None},
            {"data": json.dumps(event)},
        ]
        payload = json.dumps(
            rng.choices(payload_variants, [20, 20, 1, 1])[0],
            indent=rng.choice([None, 1]),
        )
        payload = rng.choices(
            [payload, payload[:-1], rng.choice(MALFORMED_JSON), None], [40, 1, 2, 1]
        )[0]
        received_at = timestamp_at(
            frame_id // 2 * 2 - 250 + rng.choice([0, 0.000999, 0.5])
        )
        error = "connection reset" if payload is None else None
        rows.append(
            {
                "frame_id": frame_id,
                "received_at": received_at,
                "payload": payload,
                "socket_error": error,
            }
        )
    return rows


def _build_series_specs() -> list[tuple[str, dict, list[float]]]:
    """Return (metric, labels, levels) per series. Levels are the possible gauge values or per-second counter rates."""
    project_labels = {"job": "containers", metrics.PROJECT_LABEL: metrics.OWN_PROJECT}
    other_project_labels = {
        **project_labels,
        metrics.PROJECT_LABEL: "marketdata2",
        "image": "x",
    }
    container_labels = [
        {**project_labels, "name": "w", "image": "w:1"},
        project_labels,
        other_project_labels,
    ]
    return [
        *[
            (metrics.PRICE, {"par": pair, "instance": host}, [1, 2])
            for pair in PAIRS[:3]
            for host in "ab"
        ],
        (metrics.VOLUME_24H, {"par": "KORUSDX"}, [5, 6]),
        (metrics.BATCHES, {}, [0.1]),
        (metrics.SOCKET_ERRORS, {"par": "a,b", "par1": "é"}, [0, 0, 0.01]),
        *[
            (metrics.MESSAGES_SENT, {"topic": "t", "par": pair}, [0, 0, 2])
            for pair in ("A", "B,x=y", "")
        ],
        *[
            (metrics.PUMP_DUMP_ALERTS, {"par": "A", "tipo": alert_type}, [0, 0, 0.2])
            for alert_type in ("pump", "")
        ],
        *[
            (f"{histogram}_bucket", {"topic": "t", "le": le}, [0, rate])
            for histogram in (metrics.SEND_LATENCY, metrics.BATCH_DURATION)
            for rate, le in zip(
                (1, 2, 2, 3, 3, 1), ("0.5", "1", "1.0", "10.0", "+Inf", "high")
            )
        ],
        *[
            (metrics.CONTAINER_CPU, labels, [0.8, 0.9, 1.7, 1.7])
            for labels in container_labels
        ],
        *[
            (metrics.CONTAINER_MEMORY, labels, [90, 95, 99, 99])
            for labels in container_labels
        ],
        *[
            (metrics.CONTAINER_MEMORY_LIMIT, labels, [0, 100, 100, 100])
            for labels in container_labels
        ],
        *[
            (metrics.HOST_CPU, {"cpu": cpu, "mode": mode}, [0.2, 0.4, 0.9])
            for cpu in "01"
            for mode in ("idle", "user")
        ],
        (metrics.HOST_FREE_MEMORY, {"instance": "a"}, [2**30, 3e9]),
        *[
            (metrics.DISK_FREE, {"mountpoint": mountpoint}, [10, 30, 50])
            for mountpoint in ("/", "/tmp")
        ],
        (metrics.DISK_SIZE, {"mountpoint": "/"}, [0, 100, 100]),
        *[
            (metrics.BYTES_SENT, {"device": name}, [7, 9])
            for name in ("lo", "lowpan0", "docker0", "br-docker1", "")
        ],
        (metrics.BYTES_RECEIVED, {"device": "eth0"}, [1e6]),
    ]


def _generate_samples(rng: random.Random) -> list[dict]:
    rows = []
    for metric, labels, levels in _build_series_specs():
        is_counter = metric.endswith(("_total", "_bucket"))
        second = -900 + rng.choice([0, 0, 2.000001])
        interval = rng.choice([5, 10, 15])
        value = 0.0
        level = levels[0]
        end = rng.choice([500, 900, 900])
        while second <= end:
            level = rng.choice(levels) if rng.random() < interval / 250 else level
            value = (
                (0 if rng.random() < 0.004 else value + level * interval)
                if is_counter
                else level
            )
            sample_variants = [
                [value],
                [value, value],
                [value, value - 1],
                [None],
                [float("nan")],
            ]
            for sample_value in rng.choices(sample_variants, [90, 3, 3, 1, 1])[0]:
                label_entries = [*labels.items(), *[("unset", "")] * rng.randrange(2)]
                ts = timestamp_at(
                    second
                    - rng.choices([0, 15 * 86_400 - 800, 16 * 86_400], [200, 1, 1])[0]
                )
                shuffled_labels = rng.sample(label_entries, len(label_entries))
                rows.append(
                    {
                        "metric": metric,
                        "labels": shuffled_labels,
                        "ts": ts,
                        "value": sample_value,
                    }
                )
            second += interval * rng.choices([1, 2, 30], [300, 3, 1])[0]
    return sorted(
        rows, key=lambda row: row["ts"].timestamp() + rng.choices([0, 700], [50, 1])[0]
    )


def _generate_sends(rng: random.Random) -> list[dict]:
    return [
        {
            "send_id": send_id,
            "topic": rng.choice(["market.ticker", "market.kline"]),
            "par": rng.choice(["A", "B", ""]),
            "sent_at": timestamp_at(
                rng.choice([-3600, 0, 7200]) + rng.randint(-80, 80) / 4
            ),
            "latency_s": rng.choice(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    0.001,
                    1.0,
                    5.0,
                    *[rng.expovariate(20)] * 9,
                ]
            ),
            "send_error": rng.choice([None] * 9 + ["timed\nout", ""]),
        }
        for send_id in range(900)
    ]


def _generate_batches(rng: random.Random) -> list[dict]:
    rows = []
    for site_id, query_name in ((1, "ticker"), (1, "kline"), (2, "Kline")):
        for batch_id in range(90):
            for attempt in range(rng.choice([1] * 8 + [2])):
                stats = {
                    "input_rows": rng.choice([0, 5, 70]),
                    "duration_s": rng.choice([10.0, rng.uniform(0, 40)]),
                }
                started_at = timestamp_at(batch_id**2 * 2 + attempt * 1800)
                key = {
                    "site_id": site_id,
                    "query_name": query_name,
                    "batch_id": batch_id,
                    "started_at": started_at,
                }
                rows += [{**key, **_inject_nulls(rng, stats, 0.1)}] * rng.choice(
                    [1, 1, 2]
                )
    return rows


def _generate_broker_state(rng: random.Random) -> tuple[list[dict], list[dict]]:
    polls, commits = [], []
    for site_id in (1, 2):
        second = -900
        while second < 900:
            second += rng.choices([15, 16, 400], [60, 9, 1])[0]
            for topic, partition_id in (("a", 0), ("a", 1), ("b", 0)):
                key = {"site_id": site_id, "topic": topic, "partition_id": partition_id}
                end_offset = 2**32 + second * 3
                poll = {
                    **key,
                    "polled_at": timestamp_at(second),
                    "begin_offset": end_offset - 400,
                }
                polls += [
                    {**poll, **_inject_nulls(rng, {"end_offset": end_offset}, 0.02)}
                ] * rng.choices([1, 0, 2], [30, 1, 1])[0]
                for group_name, commit_probability in (
                    ("busy", 0.5),
                    ("stalling", 0.07),
                ):
                    committed_at = timestamp_at(second + rng.choice([0, 0, 3]))
                    while rng.random() < commit_probability:
                        offset = _inject_nulls(
                            rng,
                            {
                                "committed_offset": end_offset
                                + rng.choice([50, 0, -20, -1000])
                            },
                            0.05,
                        )
                        commits.append(
                            {
                                **key,
                                "group_name": group_name,
                                "committed_at": committed_at,
                                **offset,
                            }
                        )
    return sorted(polls, key=lambda row: row["polled_at"]), sorted(
        commits, key=lambda row: row["committed_at"]
    )
