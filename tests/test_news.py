from __future__ import annotations

import itertools
import json
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from signalcast.defaults import PERIOD
from signalcast.operators import dictionary
from signalcast.period import Period
from signalcast.plans import news as jobs
from signalcast.queries.catalog import all_queries
from signalcast.sources.inputs import InputConfig, read_terms, stream_articles
from signalcast.storage.table import StoredTable
from signalcast.streaming.news import ingest_articles
from tests.building import (
    utc_ts,
    create_df,
    collect_sorted,
    write_files,
    write_table,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.samples import (
    make_article_row,
    make_bar_row,
    add_row_numbers,
    make_unused_terms,
)
from tests.stopping import SimulatedFailure, stop_at_commit

# Synthetic test data.
HEADLINES = [
    {"title": "Global Warming report", "crawled": "2019-01-01T12:10:00.000+02:00"},
    {"title": "WAR after war", "crawled": "2019-01-01T10:59:59.000+00:00"},
    {"title": "Federal workers protest", "crawled": "2019-01-01T11:00:00.000+00:00"},
]


def test_saved_keyword_counts_reload_without_source_articles(spark, tmp_path):
    files = {
        "merged_0.json": "[]",
        "merged_1.json": json.dumps(HEADLINES),
        "other.json": json.dumps(HEADLINES),
    }
    write_files(tmp_path, {"keyword.txt": "War\nGlobal Warming\nFed\nProtest \n"})
    jobs.count_keywords(
        spark,
        write_files(tmp_path / "news", files),
        str(tmp_path / "keyword.txt"),
        str(tmp_path),
    )
    counts_df = InputConfig(
        saved_counts=str(tmp_path / "keyword_counts")
    ).keyword_counts(spark)
    assert collect_sorted(counts_df) == [
        (utc_ts("2019-01-01 11:00"), "global warming", 1),
        (utc_ts("2019-01-01 11:00"), "war", 2),
        (utc_ts("2019-01-01 12:00"), "fed", 1),
    ]


@pytest.mark.parametrize(
    "name", ["article_keyword_flags", "category_news_counts", "article_search"]
)
def test_dictionary_above_inline_limit_falls_back_to_join(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(dictionary, "MAX_INLINE_ENTRIES", 2)
    result_df = all_queries()[name](spark, odd_dir)
    assert "Join" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(result_df, run_reference_sql(name, odd_dir))


@pytest.mark.parametrize("max_inline", [1000, 0])
def test_whole_word_search_matches_regex_on_all_short_strings(
    spark, monkeypatch, max_inline
):
    monkeypatch.setattr(dictionary, "MAX_INLINE_ENTRIES", max_inline)

    def generate_strings(max_length: int) -> list[str]:
        return [
            "".join(chars)
            for n in range(1, max_length + 1)
            for chars in itertools.product("eé1+_\U0001f30a", repeat=n)
        ]

    terms = generate_strings(2)
    titles = generate_strings(4)
    matcher = dictionary.build_search_matcher(
        create_df(
            spark, "keyword_terms", add_row_numbers([("c", term) for term in terms])
        )
    )
    titles_df = create_df(spark, "title string", [(title,) for title in titles])
    matched_df = dictionary.with_whole_word_hits(titles_df, matcher, F.col("title"))
    patterns = {
        term: re.compile(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])")
        for term in sorted(terms)
    }
    expected = [
        (title, [term for term, pattern in patterns.items() if pattern.search(title)])
        for title in titles
    ]
    assert collect_sorted(matched_df, "title", "hits.needle") == sorted(expected)


def test_crawl_time_string_prefilter_handles_extreme_utc_offsets(
    spark, odd_dir, tmp_path
):
    period = Period("2019-01-02 01:00", "2019-01-03 23:00")
    in_range_times = ["2019-01-01T06:00:00-18:00", "2019-01-04T16:59:59+18:00"]
    out_of_range_times = ["2019-01-01T05:59:59-18:00", "2019-01-04T17:00:00+18:00"]
    rows = [
        make_article_row(1, "war", crawled)
        for crawled in in_range_times + out_of_range_times
    ]
    inputs = replace(
        InputConfig.under(odd_dir),
        articles=write_table(tmp_path / "in.parquet", "news_articles", rows),
    )
    assert collect_sorted(inputs.keyword_counts(spark, period)) == [
        (period.start, "war", 1),
        (period.end, "war", 1),
    ]


def test_category_filter_preserves_global_keyword_indices(spark):
    terms_df = create_df(
        spark,
        "keyword_terms",
        add_row_numbers(
            [("a", "One"), ("a", "Two"), ("b", "Three"), ("b", ""), ("b", "ONE")]
        ),
    )
    assert collect_sorted(dictionary.list_terms(terms_df, "b")) == [
        (3, "b", 1, "Three", "three", 2),
        (5, "b", 2, "ONE", "one", 0),
    ]


def test_reads_dictionary_from_json_object(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "topics.json": json.dumps(
                {"weather": ["Flood", "Hail "], "money": ["Fed"]}, indent=1
            )
        },
    )
    terms_df = read_terms(spark, str(tmp_path / "topics.json"))
    assert collect_sorted(terms_df) == [
        (1, "weather", "Flood"),
        (2, "weather", "Hail "),
        (3, "money", "Fed"),
    ]


def test_prunes_keywords_below_min_total(spark, odd_dir, tmp_path):
    support_df = jobs.prune_keywords(
        spark, InputConfig.under(odd_dir), str(tmp_path), min_total=2
    )
    assert collect_sorted(support_df.where("kept"), "keyword") == [
        ("global warming",),
        ("war",),
    ]
    assert dictionary.collect_keywords(read_terms(spark, f"{tmp_path}/kept_terms")) == [
        "global warming",
        "war",
    ]


def test_collection_overwrites_only_its_batch_partition(spark, odd_dir, tmp_path):
    def run_collection(rows: list[tuple], as_of: str) -> None:
        source_path = write_table(tmp_path / "in.parquet", "news_articles", rows)
        jobs.collect(
            spark,
            source_path,
            InputConfig.under(odd_dir).keywords,
            str(tmp_path / "out"),
            as_of,
            lookback_hours=2,
        )

    def read_partitions() -> dict[str, list[dict]]:
        return {
            f"{partition_dir.parent.name}/{partition_dir.name}": [
                json.loads(line)
                for file in sorted(partition_dir.glob("*.json"))
                for line in file.read_bytes().splitlines()
            ]
            for partition_dir in (tmp_path / "out").glob("*/category=*")
        }

    rows = [
        make_article_row(1, "protest", "2019-01-01T10:30:00Z"),
        make_article_row(2, "protest", "2019-01-01T12:10:00+02:00"),
    ]
    run_collection(rows, "2019-01-01 11:00")
    run_collection(rows, "2019-01-01 12:00")
    run_collection(
        [make_article_row(3, "Ölpest", "2019-01-01T10:30:00Z")], "2019-01-01 12:00"
    )

    partitions = read_partitions()
    assert {
        name: [article["article_id"] for article in articles]
        for name, articles in partitions.items()
    } == {
        "batch=2019-01-01_09_00_00/category=unrest": [2, 1],
        "batch=2019-01-01_10_00_00/category=weather": [3],
    }
    assert {"body_text", "page_url", "locations"} <= set(
        partitions["batch=2019-01-01_10_00_00/category=weather"][0]
    )


def test_interrupted_backfill_resumes_without_repeating_runs(spark, odd_dir, tmp_path):
    inputs = InputConfig.under(odd_dir)
    table_dir = str(tmp_path)
    with stop_at_commit(2), pytest.raises(SimulatedFailure):
        jobs.backfill(spark, inputs.articles, inputs.keywords, table_dir)
    committed_files = set(StoredTable(spark, table_dir).read().inputFiles())

    partial_report_df = jobs.backfill(
        spark, inputs.articles, inputs.keywords, table_dir, until="2019-01-01 12:00"
    )
    assert collect_sorted(partial_report_df, "run_ts")[-1] == (
        utc_ts("2019-01-01 12:00"),
    )
    for _ in range(2):
        report_df = jobs.backfill(spark, inputs.articles, inputs.keywords, table_dir)
        assert_same_rows(
            report_df, run_reference_sql("backfill_news_collection", odd_dir)
        )
    assert committed_files < set(StoredTable(spark, table_dir).read().inputFiles())


def test_resumed_backfill_pushes_down_time_filters(spark, odd_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    inputs = InputConfig.under(odd_dir)
    archive = jobs.search_archive(spark, inputs.articles, inputs.keywords)
    plan_text = (
        jobs.filter_pending_hits(
            archive, utc_ts("2019-03-01 12:00"), utc_ts("2019-04-01"), 6
        )
        ._jdf.queryExecution()
        .toString()
    )
    assert (
        "GreaterThanOrEqual(crawled,2019-02-28), LessThan(crawled,2019-04-03)"
        in plan_text
    )


def test_max_signals_limits_model_inputs_but_not_keyword_queries(spark, tmp_path):
    terms = add_row_numbers([("unrest", "War"), *make_unused_terms(10_000)])
    bars = add_row_numbers(
        [
            make_bar_row("AAABBB", utc_ts(f"2019-01-01 {hour}:00"), close)
            for hour, close in ((12, 1.0), (13, 2.0))
        ]
    )
    tables = {
        "keyword_terms": terms,
        "price_bars": bars,
        "news_articles": [make_article_row(1, "war", "2019-01-01T10:30:00Z")],
    }
    data_dir = write_tables(tmp_path, tables)
    categories_df = all_queries()["keyword_categories"](spark, data_dir)
    assert collect_sorted(categories_df, "term_id", "keyword_index") == [
        (index + 1, index) for index in range(10_001)
    ]
    lifts = collect_sorted(all_queries()["keyword_event_lift"](spark, data_dir))
    assert len(lifts) == 10_001 and lifts[0] == ("AAABBB", "unused 0", 0, 0, None)
    assert lifts[-1] == ("AAABBB", "war", 1, 1, pytest.approx(4368))
    with pytest.raises(ValueError, match="more than 10,000 keywords"):
        InputConfig.under(data_dir).news_signals(spark, PERIOD)
    assert (
        len(
            replace(InputConfig.under(data_dir), max_signals=20_000)
            .news_signals(spark, PERIOD)
            .names
        )
        == 10_001
    )


def test_collected_articles_are_counted_without_duplicates_on_rerun(
    spark, odd_dir, tmp_path
):
    rows = [
        make_article_row(1, "Protest and war", "2019-01-01T10:30:00Z"),
        make_article_row(2, "protest here", "2019-01-01T10:10:00Z"),
    ]
    source_path = write_table(tmp_path / "in.parquet", "news_articles", rows)
    keywords_path = InputConfig.under(odd_dir).keywords
    collected_dir = str(tmp_path / "collected")
    # The first article belongs to two categories.
    expected = [
        (utc_ts("2019-01-01 11:00"), "protest ", 3, 2),
        (utc_ts("2019-01-01 11:00"), "war", 2, 1),
    ]
    for _ in range(2):
        jobs.collect(
            spark, source_path, keywords_path, collected_dir, "2019-01-01 11:00"
        )
        assert (
            collect_sorted(
                jobs.count_collected(
                    spark, collected_dir, keywords_path, str(tmp_path / "out")
                )
            )
            == expected
        )
    assert collect_sorted(
        jobs.count_keywords(spark, collected_dir, keywords_path, str(tmp_path))
    ) == [row[:3] for row in expected]


def test_streamed_json_articles_are_counted_without_duplicates(spark, tmp_path):
    keywords_path = write_files(tmp_path, {"keyword.txt": "War\n"}) + "/keyword.txt"
    store_dir = str(tmp_path / "store")
    in_scope_fields = {
        "lang": "english",
        "site_type": "news",
        "locations": ["australia"],
    }
    first, second = (
        {**HEADLINES[1], **in_scope_fields, "article_id": article_id}
        for article_id in (1, 2)
    )
    # A plain keyword list has no categories, and the second file contains a duplicate of the first article.
    for file_name, articles in (
        ("merged_0.json", [first]),
        ("News_a_2019-01-01_06_00_00.5.json", [first, second]),
    ):
        stream_df = stream_articles(
            spark, write_files(tmp_path / "in", {file_name: json.dumps(articles)})
        )
        ingest_articles(
            stream_df, read_terms(spark, keywords_path), store_dir
        ).awaitTermination()
    assert collect_sorted(
        jobs.count_keywords(spark, store_dir, keywords_path, str(tmp_path))
    ) == [(utc_ts("2019-01-01 11:00"), "war", 2)]
    assert collect_sorted(
        jobs.count_collected(spark, store_dir, keywords_path, str(tmp_path)),
        "n",
        "n_articles",
    ) == [(2, 2)]
