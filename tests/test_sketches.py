"""Check that approximate queries match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from signalcast.queries import news, prices
from signalcast.queries.statements import build_statement
from tests.building import collect_sorted
from tests.comparing import connect


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(
    data_dir: str, statement_name: str, columns: str, clauses: str = ""
) -> list[tuple]:
    return (
        connect(data_dir)
        .sql(
            f"SELECT {columns} FROM ({build_statement(statement_name)}) {clauses} ORDER BY ALL"
        )
        .fetchall()
    )


def assert_quantile_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    assert (values <= estimate + 1e-9).mean() >= quantile - rank_error
    assert (values < estimate - 1e-9).mean() <= quantile + rank_error


def test_approx_return_quantiles_are_within_rank_error(spark, data_dir):
    abs_returns = np.ravel(
        query_exact_results(
            data_dir,
            "hourly_price_labels",
            "abs(return_scaled)",
            "WHERE return_scaled IS NOT NULL",
        )
    )
    rows = collect_sorted(prices.approx_return_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (quantile, len(abs_returns))
        for quantile in prices.STEADY_SHARES
        if len(abs_returns)
    ]
    for quantile, _, threshold in rows:
        assert_quantile_within_rank_error(threshold, abs_returns, quantile, 0.001)


def test_approx_crawl_delay_quantiles_are_within_rank_error(spark, data_dir):
    delay_expr = "floor((epoch_us(crawled_at) - epoch_us(published_at)) / 1e6)"
    delays_by_site = dict(
        query_exact_results(
            data_dir,
            "timed_articles",
            f"site, list({delay_expr})",
            f"WHERE site || {delay_expr} IS NOT NULL GROUP BY site",
        )
    )
    rows = collect_sorted(news.approx_crawl_delay(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        site: len(delays) for site, delays in delays_by_site.items()
    }
    for site, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays_by_site[site]
            assert_quantile_within_rank_error(
                estimate, np.array(delays_by_site[site]), quantile, 0.002
            )


def test_approx_monthly_distinct_counts_are_within_relative_error(spark, data_dir):
    month_expr = "date_trunc('month', crawled_at)::DATE"
    columns = f"keyword, {month_expr}, count(*), count(DISTINCT article_id), count(DISTINCT site)"
    expected = query_exact_results(
        data_dir, "keyword_mentions", columns, "GROUP BY ALL"
    )
    for row, expected_row in zip(
        collect_sorted(news.approx_distinct_articles(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.05)
