"""Check that streaming results match batch results despite out-of-order data and mid-run failures."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Mapping
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalcast.defaults import PERIOD
from signalcast.operators import dictionary
from signalcast.plans import training
from signalcast.sources.inputs import (
    InputConfig,
    read_daily_interest,
    stream_articles,
    stream_landed_files,
)
from signalcast.sources.tables import stream_table
from signalcast.storage.table import StoredTable
from signalcast.streaming import news
from tests import samples
from tests.building import utc_ts, create_df, collect_sorted, write_table
from tests.comparing import assert_same_rows, run_reference_sql
from tests.samples import MARKET_EVENT_SETUP, MARKET_PERIOD
from tests.stopping import stop_at_commit


def run_batches_with_failure(
    spark,
    base_dir: Path,
    tables: Mapping[str, list],
    start_query: Callable[..., StreamingQuery],
    output_table: str,
):
    """Stream the rows in random order over three batches, failing the second just before its final commit."""
    store_path = str(base_dir / "store")

    def write_and_run_batch(batch_index: int) -> None:
        for name, rows in tables.items():
            shuffled_rows = random.Random(0).sample(rows, len(rows))
            write_table(
                base_dir / name / f"{batch_index}.parquet",
                name,
                shuffled_rows[batch_index::3],
            )
        start_query(
            *(stream_table(spark, str(base_dir / name), name) for name in tables),
            store=store_path,
        ).awaitTermination()

    write_and_run_batch(0)
    with stop_at_commit(1, f"/{output_table}/commits/"), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        write_and_run_batch(1)
    write_and_run_batch(2)

    # Delete the last batch's commit log entry to force a replay of data the tables already contain.
    for commit_file in (base_dir / "store" / "checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    write_and_run_batch(2)
    return StoredTable(spark, f"{store_path}/{output_table}").read()


def test_stream_counts_keywords_when_terms_exceed_inline_limit(
    spark, odd_dir, tmp_path
):
    terms_df = create_df(
        spark,
        "keyword_terms",
        samples.add_row_numbers(samples.TERMS + samples.make_unused_terms(2001)),
    )
    news.count_keywords(
        stream_articles(spark, InputConfig.under(odd_dir).articles),
        terms_df,
        str(tmp_path),
    ).awaitTermination()
    counts_df = StoredTable(spark, f"{tmp_path}/{news.KEYWORD_COUNTS}").read()
    assert_same_rows(counts_df, run_reference_sql("news_term_matrix", odd_dir))


def test_ingest_preserves_fields_and_quarantines_articles_without_timestamp(
    spark, odd_dir, tmp_path
):
    inputs = InputConfig.under(odd_dir)
    article_stream = stream_table(spark, inputs.articles, "news_articles")
    news.ingest_articles(
        article_stream, inputs.terms(spark), str(tmp_path)
    ).awaitTermination()
    weather_df = StoredTable(spark, f"{tmp_path}/{news.ARTICLES}").read(
        ["weather@2018-12-31"]
    )
    assert collect_sorted(weather_df, "title", "body_text") == [
        ("Global Warming report", "body")
    ]
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/unreadable"), "article_id")
        == [(20,)] * 8
    )


def test_streaming_event_scores_match_batch_scores(
    spark, market_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dictionary, "MAX_INLINE_ENTRIES", 2)
    inputs = InputConfig.under(market_dir)
    training_result = training.train_event_model(
        spark, inputs, str(tmp_path), MARKET_EVENT_SETUP
    )
    articles = samples.generate_synthetic_market()["news_articles"]
    # One article arrives late and affects hours on both sides of a segment boundary.
    for batch_index, rows in enumerate(
        [articles[:210] + articles[211:], articles[210:211]]
    ):
        write_table(tmp_path / "in" / f"{batch_index}.parquet", "news_articles", rows)
        article_stream = stream_table(spark, str(tmp_path / "in"), "news_articles")
        news.score_events(
            article_stream,
            f"{tmp_path}/event_model",
            MARKET_PERIOD,
            f"{tmp_path}/store",
        ).awaitTermination()

    n_hits = (
        F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x)
        .cast("bigint")
        .alias("n_hits")
    )
    hits_df = (
        inputs.news_signals(spark, MARKET_PERIOD)
        .lag_features()
        .select("hour_ts", n_hits)
    )
    expected_df = hits_df.join(
        training_result.forecasts.select("hour_ts", "event_score").distinct(), "hour_ts"
    )
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/store/{news.EVENT_SCORES}").read(), expected_df
    )
