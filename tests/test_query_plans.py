"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from signalcast.defaults import PERIOD
from signalcast.operators import dictionary, forecasts, orders
from signalcast.queries.catalog import all_queries
from signalcast.sources.inputs import InputConfig
from signalcast.sources.tables import load_table


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan_text))


@pytest.fixture(autouse=True)
def as_if_large(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize(
    "name",
    [
        "hourly_signals",
        "event_features",
        "movement_features",
        "signal_coverage",
        "keyword_event_lift",
        "signal_lag_correlation",
        "news_interest_correlation",
        "category_news_counts",
        "approx_keyword_candidates",
        "roc_curve",
        "per_class_auc",
        "confusion_matrix",
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, small_dir, name
):
    plan_text = plan(all_queries()[name](spark, small_dir))
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|Python", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_price_labels",
        "price_gaps",
        "chronological_split",
        "point_in_time_returns",
    ],
)
def test_bars_are_scanned_once_and_aggregated_hourly_before_windowing(
    spark, small_dir, name
):
    plan_text = plan(all_queries()[name](spark, small_dir))
    assert (
        plan_text.count("FileScan"),
        count_shuffles(plan_text),
        "Join" in plan_text,
    ) == (1, 2, False)
    assert "partial_max" in plan_text.rpartition("Exchange")[2]


def test_volume_uses_one_shuffle_and_parses_each_timestamp_once(spark, small_dir):
    plan_text = plan(orders.hourly_volume(load_table(spark, small_dir, "trade_orders")))
    assert (count_shuffles(plan_text), plan_text.count("gettimestamp")) == (1, 2)
    assert "In(side, [Buy,Sell])" in plan_text


def test_keyword_counts_prune_columns_and_match_each_title_once(spark, small_dir):
    plan_text = plan(InputConfig.under(small_dir).keyword_counts(spark))
    assert (count_shuffles(plan_text), plan_text.count("lower(title")) == (1, 1)
    assert "ReadSchema: struct<title:string,crawled:string>" in plan_text


def test_period_filter_is_pushed_down_to_article_scan(spark, small_dir):
    plan_text = plan(InputConfig.under(small_dir).keyword_counts(spark, PERIOD))
    assert (
        "GreaterThanOrEqual(crawled,2018-09-29), LessThan(crawled,2019-04-02)"
        in plan_text
    )


def test_search_has_no_shuffle_and_preview_limits_rows_before_shuffle(spark, small_dir):
    assert count_shuffles(plan(all_queries()["article_search"](spark, small_dir))) == 0
    assert (
        "WindowGroupLimit"
        in plan(all_queries()["article_preview"](spark, small_dir)).rpartition(
            "Exchange"
        )[2]
    )


def test_region_filter_is_pushed_down_to_both_interest_scans(spark, small_dir):
    assert (
        plan(InputConfig.under(small_dir).interest_scores(spark)).count(
            "EqualTo(geo,US)"
        )
        == 2
    )


@pytest.fixture
def small_skew_limits(setting):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")


def test_outcome_join_splits_skewed_forecast_hour(spark, odd_dir, small_skew_limits):
    forecast_exprs = [
        "'AAABBB' AS ticker",
        "TIMESTAMP '2019-01-01 10:00:00' AS hour_ts",
        "id / 1e5 AS event_prob",
    ]
    forecast_log_df = (
        spark.range(0, 40_000, 1, 8).selectExpr(*forecast_exprs).checkpoint()
    )
    joined_df = forecasts.join_event_outcomes(
        forecast_log_df,
        forecasts.get_outcomes(InputConfig.under(odd_dir).labels(spark, PERIOD)),
    )
    assert len(joined_df.collect()) == 40_000 and "skew=true" in plan(joined_df)


def test_dictionary_join_splits_skewed_title(spark, small_skew_limits, monkeypatch):
    monkeypatch.setattr(dictionary, "MAX_INLINE_ENTRIES", 0)
    articles_df = (
        spark.range(0, 40_000, 1, 8).selectExpr("id", "'war' AS title").checkpoint()
    )
    matched_df = dictionary.build_matcher_from_list(spark, ["war"]).with_hits(
        articles_df, articles_df.title
    )
    assert sum(
        len(row.hits) for row in matched_df.collect()
    ) == 40_000 and "skew=true" in plan(matched_df)
