from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from signalcast.operators import prices, timeseries
from signalcast.period import HOUR, Period
from signalcast.plans.prices import label_prices
from tests.building import utc_ts, create_df, collect_sorted, write_files

BARS_SCHEMA = "ticker string, bar_ts timestamp, close_price double, load_order bigint"

# Synthetic test data.
PRICE_CSV = """<TICKER>,<DTYYYYMMDD>,<TIME>,<OPEN>,<CLOSE>
AAABBB,20181231,230000,9.0,1.0000
AAABBB,20190101,100,9.0,1.0500
AAABBB,20190101,10000,9.0,1.1000
AAABBB,20190101,15900,9.0,1.9000
AAABBB,20190101,40000,9.0,7.0000
AAABBB,20190101,40000,9.0,1.1300
AAABBB,20190101,50000,9.0,1.0900
AAABBB,20190101,60000,9.0,1.0901
AAABBB,20190101,90000,9.0,2.0000
"""


def test_computes_labels_from_price_file(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"AAABBB.txt": PRICE_CSV})
    labels_df = label_prices(
        spark,
        input_dir,
        "2019-01-01 00:00",
        "2019-01-01 07:00",
        output=str(tmp_path / "out"),
    )
    _, closes, pct_returns, scaled_returns, labels = zip(
        *collect_sorted(
            labels_df, "hour_ts", "close_price", "return_pct", "return_scaled", "label"
        )
    )
    assert closes == pytest.approx((None, 1.1, 1.11, 1.12, 1.13, 1.09, 1.0901, 1.0901))
    assert pct_returns == pytest.approx(
        (None, 0.900901, 0.892857, 0.884956, -3.669725, 0.009173, 0, None), abs=1e-6
    )
    assert scaled_returns == pytest.approx((None, 0.2, 0.2, 0.2, -0.8, 0.002, 0, None))
    assert labels == (0, 1, 1, 1, -1, 0, 0, 0)


def test_label_threshold_is_configurable(spark, tmp_path):
    write_files(tmp_path, {"AAABBB.txt": PRICE_CSV})
    labels_df = label_prices(
        spark,
        str(tmp_path / "AAABBB.txt"),
        "2019-01-01 00:00",
        "2019-01-01 07:00",
        threshold=0.5,
    )
    assert [label for _, label in collect_sorted(labels_df, "hour_ts", "label")] == [
        0,
        0,
        0,
        0,
        -1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("start", "end", "message"),
    [
        ("2019-01-02", "2019-01-01", "is after the end"),
        ("2019-01-01 00:30", "2019-01-02", "whole hours"),
    ],
)
def test_rejects_invalid_period(spark, start, end, message):
    with pytest.raises(ValueError, match=message):
        label_prices(spark, "never read", start, end)


def test_single_hour_is_labeled_steady(spark):
    hour = utc_ts("2019-01-01")
    labels_df = prices.label_hours(
        create_df(spark, BARS_SCHEMA, [("A", hour, 2.0, 1)]), Period(hour, hour)
    )
    assert collect_sorted(labels_df) == [("A", hour, 2.0, True, None, None, 0)]


@given(
    st.lists(
        st.lists(st.none() | st.floats(-100, 100), min_size=12, max_size=12),
        min_size=20,
        max_size=20,
    )
)
def test_interpolation_matches_pandas(spark, price_series):
    period = Period("2019-01-01 00:00", "2019-01-01 11:00")
    closes_by_ticker = {
        f"T{index:02}": closes
        for index, closes in enumerate(price_series)
        if set(closes) != {None}
    }
    bars = [
        (ticker, period.start + hour * HOUR, close, 0)
        for ticker, closes in closes_by_ticker.items()
        for hour, close in enumerate(closes)
        if close is not None
    ]
    interpolated_rows = collect_sorted(
        prices.compute_hourly_closes(
            create_df(spark, BARS_SCHEMA, bars[::-1]).repartition(3), period
        )
    )
    expected = [
        value
        for closes in closes_by_ticker.values()
        for value in pd.Series(closes, dtype=float).interpolate()
    ]
    np.testing.assert_allclose(
        np.array([row[2] for row in interpolated_rows], float), expected, atol=1e-9
    )


def test_point_in_time_returns_have_no_lookahead(spark):
    period = Period("2019-01-01 00:00", "2019-01-01 09:00")
    bars = [
        ("A", period.start + step * 0.7 * HOUR, float(step * step % 5), step)
        for step in range(-1, 14)
    ]
    cutoff = utc_ts("2019-01-01 05:00")
    full_returns = collect_sorted(
        prices.point_in_time_returns(create_df(spark, BARS_SCHEMA, bars), period)
    )
    as_of_returns = collect_sorted(
        prices.point_in_time_returns(
            create_df(spark, BARS_SCHEMA, [bar for bar in bars if bar[1] <= cutoff]),
            period,
        )
    )
    assert full_returns[:6] == as_of_returns[:6]
    assert full_returns[6:] != as_of_returns[6:]


def test_chronological_split_holds_out_last_hours_of_each_series(spark):
    series_lengths = {"A": 10, "B": 20, "C": 720, "D": 1}
    rows = [
        (ticker, utc_ts("2019-01-01") + hour * HOUR)
        for ticker, length in series_lengths.items()
        for hour in range(length)
    ]
    split_df = timeseries.chronological_split(
        create_df(spark, "ticker string, hour_ts timestamp", rows), ["ticker"]
    )
    first_test_rows_df = (
        split_df.where("split_name = 'test'").groupBy("ticker").min("row_no")
    )
    assert collect_sorted(first_test_rows_df) == [
        ("A", 9),
        ("B", 18),
        ("C", 613),
        ("D", 1),
    ]


def test_split_fraction_avoids_floating_point_rounding_error(spark):
    period = Period("2019-01-01", utc_ts("2019-01-01") + 99 * HOUR)
    assert period.tail_start(0.07) == period.end - 6 * HOUR
    hours_df = period.hours(spark).selectExpr("'A' AS ticker", "hour_ts")
    assert (
        timeseries.chronological_split(hours_df, ["ticker"], 0.07)
        .where("split_name = 'test'")
        .count()
        == 7
    )
