"""Test that download detection and rescaling are consistent for short and long series and limit hourly row shuffles."""

from __future__ import annotations

import pytest

from signalcast.operators import downloads, interest, rows
from signalcast.period import HOUR
from tests.building import utc_ts, create_df, collect_sorted
from tests.samples import add_row_numbers
from tests.shuffling import get_shuffle_row_counts

START = utc_ts("2019-01-01")


@pytest.fixture(params=["short", "long"])
def any_length(request, monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if request.param == "long":
        monkeypatch.setattr(rows, "MIN_LARGE_GROUP", 0)


def create_daily_readings_df(spark):
    return interest.get_valid_readings(
        create_df(spark, "interest_daily", [(1, "US", "war", START.date(), "60")])
    )


def rescale_hourly(spark, hourly_rows: list[tuple]):
    return downloads.rescale(
        create_df(spark, "interest_hourly", hourly_rows),
        create_daily_readings_df(spark),
    )


def make_hourly_row(
    hour_offset: float | None, value: str | None, is_partial: bool | None = False
) -> tuple:
    return (
        "US",
        "war",
        None if hour_offset is None else START + hour_offset * HOUR,
        value,
        is_partial,
    )


def test_hourly_rows_are_shuffled_twice(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    hourly_rows = add_row_numbers([make_hourly_row(hour, "10") for hour in range(2400)])
    assert (
        sum(
            n_rows > 1000
            for n_rows in get_shuffle_row_counts(rescale_hourly(spark, hourly_rows))
        )
        == 2
    )


def test_download_spans_day_boundaries_and_interleaved_series(spark, any_length):
    hourly_rows = [
        ("US", keyword, START + hour * HOUR, "10", False)
        for hour in range(60)
        for keyword in ("war", "calm")
    ]
    scaled_rows = collect_sorted(
        rescale_hourly(spark, add_row_numbers(hourly_rows)),
        "keyword",
        "download_id",
        "scaled_interest",
    )
    assert scaled_rows == [("calm", 2, None)] * 60 + [("war", 1, 60.0)] * 60


def test_falls_back_to_earlier_download_for_missing_timestamps(spark, any_length):
    complete_rows = [make_hourly_row(hour, "10") for hour in (0, 1, 2)]
    rows_with_gap = [
        make_hourly_row(0, "20"),
        make_hourly_row(1, None),
        make_hourly_row(2, "40", True),
    ]
    half_hour_rows = [make_hourly_row(hour, "<1") for hour in (0.5, 1.5, 2.5)]
    scaled_rows = collect_sorted(
        rescale_hourly(
            spark, add_row_numbers(complete_rows + rows_with_gap + half_hour_rows)
        )
    )
    assert {(row[2] - START) / HOUR: row[3:] for row in scaled_rows} == {
        0: (4, 3.0, 60.0),
        1: (1, 6.0, 60.0),
        2: (4, 3.0, 120.0),
        **dict.fromkeys([0.5, 1.5, 2.5], (7, None, None)),
    }
    assert len(scaled_rows) == 6


def test_handles_null_keys_and_duplicate_rows(spark, any_length, setting):
    # A row with a null timestamp continues a download only within its partition, so coalesce these few rows into one.
    setting("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hourly_rows = [
        (1, *make_hourly_row(0, "10")),
        (2, *make_hourly_row(None, "5")),
        (3, *make_hourly_row(7, "20", None)),
        (4, None, "war", START, "1", False),
        (5, "US", None, START, "1", False),
        *[(6, *make_hourly_row(9, "30"))] * 2,
        (None, "US", "calm", START, "1", False),
    ]
    assert collect_sorted(rescale_hourly(spark, hourly_rows)) == [
        ("US", "calm", START, None, None, None),
        ("US", "war", None, 1, 4.0, 20.0),
        ("US", "war", START, 1, 4.0, 40.0),
        ("US", "war", START + 7 * HOUR, 1, 4.0, 80.0),
        ("US", "war", START + 9 * HOUR, 6, 2.0, 60.0),
    ]
    assert collect_sorted(rescale_hourly(spark, [])) == []


def test_heavily_duplicated_hour_yields_one_daily_scale_factor(spark):
    raw_df = create_df(
        spark, "interest_hourly", add_row_numbers([make_hourly_row(3, "10")] * 500)
    )
    hourly_df = downloads._with_day_start(
        interest.get_valid_readings(downloads.with_download_id(raw_df))
    )
    assert collect_sorted(
        downloads._compute_daily_scale_factors(
            hourly_df, create_daily_readings_df(spark)
        ),
        "download_id",
        "scale_factor",
    ) == [(500, 6.0)]


def test_large_group_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(rows, "MIN_LARGE_GROUP", 0)
    skewed_df = spark.range(0, 1000, 1, 4).selectExpr(
        "if(id < 10, id, NULL) AS series", "0 AS hour", "id AS load_order"
    )
    latest_df = rows.keep_latest(skewed_df, ["series", "hour"], gather_by=["series"])
    assert sorted(get_shuffle_row_counts(latest_df)) == [4, 11]
    assert collect_sorted(latest_df) == [
        (None, 0, 999),
        *((series, 0, series) for series in range(10)),
    ]
