from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.functions import money, times
from orderflow.functions.sketches import distinct_sketch
from tests.samples import INFINITY, NAN, at, create_dataframe, collect_rows


def create_amounts_df(spark, *values):
    return create_dataframe(spark, "amount double", [(value,) for value in values])


def test_round_to_cents_rounds_half_away_from_zero(spark):
    rounded_df = create_amounts_df(
        spark, 1.005, -1.005, 2.675, 0.004, NAN, None
    ).select(money.round_to_cents("amount"))
    assert collect_rows(rounded_df) == [
        (1.01,),
        (-1.01,),
        (2.68,),
        (0.0,),
        ("NaN",),
        (None,),
    ]


def test_to_stored_decimal_returns_null_for_overflow_and_non_finite_values(spark):
    decimal_df = create_amounts_df(
        spark, 99_999_999.99, 1e8, -1e8, NAN, INFINITY
    ).select(money.to_stored_decimal(F.col("amount")))
    assert collect_rows(decimal_df) == [
        (Decimal("99999999.99"),),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("values", "total", "finite_total"),
    [
        ([0.1, 0.2, None], 0.3, 0.3),
        ([None], None, 0.0),
        ([1.0, NAN], "NaN", 1.0),
        ([1.0, INFINITY], INFINITY, 1.0),
        ([INFINITY, -INFINITY], "NaN", 0.0),
        ([1e15, 0.01, 0.02, -1e15], 0.03, 0.03),
    ],
)
def test_totals(spark, values, total, finite_total):
    amount = F.col("amount")
    totals_df = (
        create_amounts_df(spark, *values)
        .coalesce(1)
        .agg(money.total(amount), money.finite_total(amount))
    )
    assert collect_rows(totals_df) == [(total, finite_total)]


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("1 minute", 60),
        ("2 MINUTES 30 seconds", 150),
        ("1.5 seconds", 1.5),
        ("0 seconds", 0),
        ("1 week", 604_800),
    ],
)
def test_parses_durations(text, seconds):
    assert times.micros(text) == seconds * times.SECOND


@pytest.mark.parametrize(
    "text", ["", "minute", "10", "-1 minute", "1 month", "1 minute or so"]
)
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError, match="not a duration"):
        times.micros(text)


def test_instant_defaults_to_utc_without_explicit_timezone(spark):
    inputs = [
        "2025-04-14 12:00",
        "2025-04-14T14:00+02:00",
        datetime(2025, 4, 14, 12),
        date(2025, 4, 14),
    ]
    [(instants,)] = collect_rows(spark.range(1), F.array(*map(times.instant, inputs)))
    assert instants == (at(0), at(0), at(0), at(-12 * 3_600))


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        at(0),
        at(-12 * 3_600),
        at(-12 * 3_600 - 0.001),
        epoch,
        epoch - timedelta(microseconds=1),
    ]
    calendar_df = create_dataframe(
        spark, "time timestamp", [(ts,) for ts in timestamps]
    ).select(
        times.window_start("time", "1 minute"),
        times.utc_hour("time"),
        times.utc_date("time"),
        times.week_start("time"),
    )

    def build_expected_row(ts):
        minute = ts.replace(second=0, microsecond=0)
        return (
            minute,
            ts.hour,
            ts.date(),
            minute.replace(hour=0, minute=0) - timedelta(ts.weekday()),
        )

    assert collect_rows(calendar_df) == [build_expected_row(ts) for ts in timestamps]


def test_distinct_sketch_counts_empty_string_and_ignores_null(spark):
    names_df = create_dataframe(
        spark, "name string", [("",), ("ann",), ("ann",), ("Ann",), (None,)]
    )
    assert collect_rows(
        names_df.agg(F.hll_sketch_estimate(distinct_sketch("name")))
    ) == [(3,)]
