from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from signalcast.defaults import PERIOD
from signalcast.operators import signals
from signalcast.operators.lags import SEGMENT_HOURS, Signals
from signalcast.period import HOUR
from signalcast.plans.interest import save_scores
from signalcast.plans.orders import save_volume
from signalcast.sources.inputs import InputConfig
from signalcast.storage import sinks
from tests.building import utc_ts, create_df, collect_sorted
from tests.comparing import assert_same_rows
from tests.samples import MARKET_PERIOD

SIGNALS_SCHEMA = "ticker string, hour_ts timestamp, signals array<double>"


@pytest.mark.parametrize("lags", [1, 24, SEGMENT_HOURS + 5])
def test_lag_features_match_pandas_shift_across_segment_boundaries(spark, lags):
    rng = np.random.default_rng(lags)
    series = {
        "long": rng.random((2 * SEGMENT_HOURS + 7, 2)),
        "short": rng.random((3, 2)),
        "single": rng.random((1, 2)),
    }
    rows = [
        (
            ticker,
            utc_ts("1969-12-20") + hour * HOUR,
            list(signal_values),
        )
        for ticker, values in series.items()
        for hour, signal_values in enumerate(values)
    ]
    features_df = Signals(
        create_df(spark, SIGNALS_SCHEMA, rows[::-1]).repartition(5),
        ("ticker",),
        ("a", "b"),
        lags,
    ).lag_features()
    expected = [
        np.hstack(
            [pd.DataFrame(values).shift(lag).fillna(0) for lag in range(1, lags + 1)]
        )
        for values in series.values()
    ]
    np.testing.assert_array_equal(
        [row[2] for row in collect_sorted(features_df)], np.vstack(expected)
    )


def test_feature_names_match_feature_order(spark, market_dir):
    inputs = InputConfig.under(market_dir)
    assert inputs.news_signals(spark, MARKET_PERIOD).feature_names[:4] == [
        "calm_1",
        "storm_1",
        "absent_1",
        "calm_2",
    ]
    feature_names = inputs.movement_signals(spark, MARKET_PERIOD).feature_names
    assert feature_names[:5] == [
        "return_scaled_1",
        "Storm_score_1",
        "event_prob_1",
        "volume_buy_1",
        "volume_sell_1",
    ]
    assert feature_names[-1] == "volume_sell_24"


@pytest.mark.parametrize(
    ("left_out", "lost"),
    [
        ("interest_hourly", {"Storm_score"}),
        ("forecast_log", {"event_prob"}),
        ("orders", {"volume_buy", "volume_sell"}),
    ],
)
def test_omitted_source_is_excluded_from_signal_vector(
    spark, market_dir, left_out, lost
):
    inputs = InputConfig.under(market_dir)
    all_signals = inputs.movement_signals(spark, MARKET_PERIOD)
    remaining_signals = replace(inputs, **{left_out: None}).movement_signals(
        spark, MARKET_PERIOD
    )
    assert set(all_signals.names) - set(remaining_signals.names) == lost
    assert_same_rows(
        remaining_signals.rows, all_signals.only(remaining_signals.names).rows
    )


def test_signals_from_saved_tables_match_raw_sources(spark, odd_dir, tmp_path):
    raw_inputs = InputConfig.under(odd_dir)
    output_dir = str(tmp_path)
    save_volume(spark, raw_inputs.orders, output_dir)
    save_scores(
        spark, raw_inputs.interest_hourly, raw_inputs.interest_daily, output_dir
    )
    sinks.save(
        raw_inputs.event_probs(spark).withColumnRenamed("event_prob", "event_score"),
        output_dir,
        "event_scores",
    )
    saved_inputs = InputConfig(
        raw_inputs.bars,
        saved_volume=f"{output_dir}/volume",
        saved_interest=f"{output_dir}/interest_scores",
        saved_event_scores=f"{output_dir}/event_scores",
    )
    saved_signals = saved_inputs.movement_signals(spark, PERIOD)
    raw_signals = raw_inputs.movement_signals(spark, PERIOD)
    assert saved_signals.names == raw_signals.names
    assert_same_rows(saved_signals.rows, raw_signals.rows)


def test_features_are_compatible_with_mllib(spark, market_dir):
    inputs = InputConfig.under(market_dir)
    features = signals.event_features(
        inputs.labels(spark, MARKET_PERIOD), inputs.news_signals(spark, MARKET_PERIOD)
    )
    training_df = signals.as_training_vectors(features).selectExpr(
        "features", "abs(label) AS label"
    )
    assert LogisticRegression(maxIter=5).fit(training_df).summary.areaUnderROC > 0.7
