"""Data quality checks that count the raw rows the jobs drop, replace or double-count. Each table is scanned once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.numbers import parse_search_interest
from signalcast.functions.times import hours
from signalcast.operators import news, orders, prices
from signalcast.operators.interest import SERIES_KEYS


def _build_report(
    group_counts: DataFrame, table_name: str, **failure_counts: Column
) -> DataFrame:
    """Build one report row per check by summing each group's raw row count ``n`` and its failure count."""

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    checks = [
        F.struct(F.lit(name).alias("check_name"), sum_or_zero(count).alias("n_failed"))
        for name, count in failure_counts.items()
    ]
    totals = group_counts.agg(
        sum_or_zero(F.col("n")).alias("n_rows"), F.array(*checks).alias("checks")
    )
    check_results = totals.select("n_rows", F.inline("checks"))
    return check_results.select(
        F.lit(table_name).alias("table_name"), "check_name", "n_rows", "n_failed"
    )


def check_bars(price_bars: DataFrame) -> DataFrame:
    group_counts = (
        prices.with_bar_time(price_bars)
        .groupBy("ticker", "bar_ts")
        .agg(F.count("*").alias("n"))
    )
    is_valid = F.col("bar_ts").isNotNull()
    n = F.col("n")
    return _build_report(
        group_counts,
        "price_bars",
        unusable=F.when(~is_valid, n),
        superseded=F.when(is_valid, n - 1),
    )


def check_orders(
    trade_orders: DataFrame, layout: orders.OrderFormat = orders.STANDARD_FORMAT
) -> DataFrame:
    group_counts = orders.with_utc_times(
        trade_orders.groupBy(*trade_orders.columns).agg(F.count("*").alias("n")), layout
    )
    is_closed_trade = (
        layout.is_trade() & F.col("open_ts").isNotNull() & F.col("close_ts").isNotNull()
    )
    return _build_report(
        group_counts,
        "trade_orders",
        still_open=F.when(layout.is_open(), F.col("n")),
        invalid=F.when(layout.is_open() | is_closed_trade, 0).otherwise(F.col("n")),
        repeated=F.col("n") - 1,
    )


def check_articles(
    articles: DataFrame, lookback_hours: int = defaults.LOOKBACK_HOURS
) -> DataFrame:
    failure_conditions = {
        "no_crawl_time": F.col("crawled_at").isNull(),
        "no_title": F.coalesce("title", F.lit("")) == "",
        "late": F.col("fetched_at") > F.col("crawled_at") + hours(lookback_hours),
    }
    group_counts = (
        news.with_crawl_time(articles)
        .groupBy("article_id")
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
    return _build_report(
        group_counts,
        "news_articles",
        repeated=F.col("n") - 1,
        **{name: F.col(name) for name in failure_conditions},
    )


def check_interest(
    raw_interest: DataFrame, table_name: str, time_col: str
) -> DataFrame:
    group_counts = raw_interest.groupBy(*SERIES_KEYS, time_col).agg(
        F.count("*").alias("n"),
        F.count(parse_search_interest(F.col("interest"))).alias("readable"),
    )
    n_valid = F.col("readable")
    return _build_report(
        group_counts,
        table_name,
        unreadable=F.col("n") - n_valid,
        superseded=F.when(n_valid > 0, n_valid - 1),
    )
