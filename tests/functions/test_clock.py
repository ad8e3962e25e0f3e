import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import EPOCH, MIDNIGHT_MS, timestamp_at, collect_tuples
from tickloom.functions import clock


def eval_column(spark, column):
    return collect_tuples(spark.range(1).select(column))[0][0]


@pytest.mark.parametrize(
    "ms", [0, -1, MIDNIGHT_MS - 1, MIDNIGHT_MS, MIDNIGHT_MS + 47_999_999]
)
def test_calendar_fields_are_utc(spark, ms):
    ts = EPOCH + datetime.timedelta(milliseconds=ms)
    epoch_ms = F.lit(ms).cast("long")
    fields = [
        fn(epoch_ms)
        for fn in (clock.instant, clock.utc_date, clock.utc_hour, clock.utc_text)
    ]
    assert collect_tuples(spark.range(1).select(*fields)) == [
        (ts, ts.date(), ts.hour, f"{ts:%Y-%m-%d %H:%M:%S}")
    ]


def test_epoch_in_wrong_unit_returns_null(spark):
    epoch_ns = F.lit(MIDNIGHT_MS * 1_000_000)
    fields = [fn(epoch_ns) for fn in (clock.instant, clock.utc_date, clock.utc_text)]
    assert collect_tuples(spark.range(1).select(*fields)) == [(None, None, None)]


def test_rounding_to_multiples_handles_negative_values(spark):
    rounded_df = spark.range(-16, 17).select(
        "id", clock.floor_to("id", 15), clock.ceil_to("id", 15)
    )
    assert collect_tuples(rounded_df) == [
        (n, n // 15 * 15, -(-n // 15) * 15) for n in range(-16, 17)
    ]


@pytest.mark.parametrize("second", [0, 0.000001, 59.59632, -0.5])
def test_receipt_time_round_trips(spark, second):
    text = clock.format_receipt_time(F.lit(timestamp_at(second)))
    assert eval_column(spark, text) == timestamp_at(second).isoformat()
    assert (
        eval_column(spark, clock.parse_receipt_ms(text))
        == MIDNIGHT_MS + second * 1000 // 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-01",
        "2025-02-30T00:00:00+00:00",
        "2025-03-01T00:00:00.123+00:00",
        "2025-03-01T00:00:00+00:00\n",
    ],
)
def test_malformed_receipt_time_parses_to_null(spark, text):
    assert eval_column(spark, clock.parse_receipt_ms(F.lit(text))) is None
