from __future__ import annotations

import pytest

from signalcast.period import HOUR
from signalcast.plans.interest import export_categories, save_scores
from signalcast.sources.inputs import InputConfig
from signalcast.sources.saved import read_scores_csv, read_wide_csv
from tests.building import (
    utc_ts,
    read_csv_rows,
    collect_sorted,
    write_files,
    write_table,
)
from tests.comparing import assert_same_rows
from tests.samples import add_row_numbers
from tests.shuffling import recorded_shuffles

# Synthetic test data.
DAILY_CSV = "Category: All\n\nDay,Snow Storm: (US)\n2019-01-01,50\n2019-01-03,<1\n2019-01-04,20\n"
HOURLY_CSV = """date,Snow Storm,isPartial
2019-01-01 00:00:00,30,False
2019-01-01 00:00:00,10,False
2019-01-02 05:00:00,4,False
2019-01-03 01:00:00,90,False
2019-01-04 00:00:00,3,True
2019-01-04 01:00:00,99,True
"""


@pytest.mark.parametrize(("region_folder", "as_geo"), [("US/", None), ("", "US")])
def test_computes_scores_from_csv_directories(spark, tmp_path, region_folder, as_geo):
    hourly_dir = write_files(
        tmp_path / "hourly", {f"{region_folder}Snow Storm.csv": HOURLY_CSV}
    )
    daily_dir = write_files(
        tmp_path / "daily", {f"{region_folder}Snow Storm/multiTimeline.csv": DAILY_CSV}
    )
    scores = collect_sorted(
        save_scores(spark, hourly_dir, daily_dir, str(tmp_path), as_geo).where(
            "geo = 'US'"
        ),
        "hour_ts",
        "score",
    )
    assert len(scores) == 73
    assert [row for row in scores if row[1]] == [
        (utc_ts("2019-01-01"), 500),
        (utc_ts("2019-01-02 05:00"), 200),
        (utc_ts("2019-01-04"), 60),
    ]


def test_writes_wide_table_per_region_with_only_its_keywords(spark, odd_dir, tmp_path):
    inputs = InputConfig.under(odd_dir)
    write_files(
        tmp_path,
        {"interest_scores/geo=STALE/old.csv": "hour,x\n2019-01-01 00:00:00,1\n"},
    )
    scores_df = save_scores(
        spark, inputs.interest_hourly, inputs.interest_daily, str(tmp_path)
    )

    scores_dir = tmp_path / "interest_scores"
    assert read_csv_rows(scores_dir / "geo=US" / "month=2019-01")[:3] == [
        ["hour", "Protest _score", "WAR_score", "War_score", "Ölpest_score"],
        ["2019-01-01 00:00:00", "8.0", "10.0", "500.0", ""],
        ["2019-01-01 01:00:00", "0.0", "", "0.0", ""],
    ]
    assert read_csv_rows(scores_dir / "geo=G B+" / "month=2019-02")[0] == [
        "hour",
        'Rate, "prime"_score',
        "U.S._score",
    ]
    assert_same_rows(
        read_scores_csv(spark, str(scores_dir)),
        scores_df.select("geo", "keyword", "hour_ts", "score"),
    )


def test_first_column_is_parsed_as_hour_regardless_of_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"AAABBB.csv": ",a b,c\r\n2019-01-01 01:00:00,0,\r\n"}
    )
    assert collect_sorted(read_wide_csv(spark, input_dir, "pair")) == [
        ("AAABBB", utc_ts("2019-01-01 01:00"), "a b", 0.0)
    ]


def test_export_filters_by_region_and_category(spark, odd_dir, tmp_path):
    inputs = InputConfig.under(odd_dir)
    aligned_df = export_categories(
        spark,
        inputs.interest_hourly,
        inputs.keywords,
        str(tmp_path),
        "2019-01-01",
        "2019-01-01 11:00",
        "US",
        "unrest",
    )
    assert collect_sorted(aligned_df, "hour_ts", "interests") == [
        (utc_ts("2019-01-01"), [10, 8]),
        (utc_ts("2019-01-01 11:00"), [7, None]),
    ]
    assert read_csv_rows(tmp_path / "by_category") == [
        ["hour", "War", "Protest "],
        ["2019-01-01 00:00:00", "10", "8"],
        ["2019-01-01 11:00:00", "7", ""],
    ]
    assert read_csv_rows(tmp_path / "by_keyword" / "geo=US" / "keyword=War") == [
        ["hour", "interest", "is_partial"],
        ["2019-01-01 00:00:00", "10", "true"],
        ["2019-01-01 11:00:00", "7", ""],
    ]


def run_category_export(spark, output_dir, hourly: str, **options: str):
    terms_path = write_table(
        output_dir / "terms.parquet",
        "keyword_terms",
        add_row_numbers([("weather", "Snow Storm")]),
    )
    return export_categories(
        spark,
        hourly,
        terms_path,
        str(output_dir),
        "2019-01-01",
        "2019-01-31",
        **options,
    )


def test_export_deduplicates_and_partitions_output_in_one_shuffle(spark, tmp_path):
    timestamps = [utc_ts("2019-01-01") + hour * HOUR for hour in range(100)]
    keywords = ["Snow Storm", "Hail"]
    rows = add_row_numbers(
        [("US", keyword, ts, "1", False) for keyword in keywords for ts in timestamps]
    )
    hourly_path = write_table(tmp_path / "hourly.parquet", "interest_hourly", rows)
    terms_path = write_table(
        tmp_path / "terms.parquet",
        "keyword_terms",
        add_row_numbers([("weather", keyword) for keyword in keywords]),
    )
    with recorded_shuffles() as shuffles:
        export_categories(
            spark, hourly_path, terms_path, str(tmp_path), timestamps[0], timestamps[-1]
        )
    assert shuffles.count(len(rows)) == 1


@pytest.mark.parametrize("min_large_group", [0, 100])
@pytest.mark.parametrize("options", [{}, {"geo": "US"}, {"as_geo": "GB"}])
def test_export_writes_one_file_per_series(
    spark, tmp_path, setting, monkeypatch, options, min_large_group
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("signalcast.operators.rows.MIN_LARGE_GROUP", min_large_group)
    run_category_export(
        spark,
        tmp_path,
        write_files(tmp_path / "hourly", {"US/Snow Storm.csv": HOURLY_CSV}),
        **options,
    )
    assert [row[1] for row in read_csv_rows(tmp_path / "by_keyword")] == [
        "interest",
        "10",
        "4",
        "90",
        "3",
        "99",
    ]


def test_export_handles_null_keys_and_duplicate_rows(spark, tmp_path):
    hour = utc_ts("2019-01-01")
    rows = [
        (1, None, "Snow Storm", hour, "1", False),
        *[(2, None, "Snow Storm", hour, "2", None)] * 2,
        (3, None, "Snow Storm", hour, None, False),
        (4, "US", None, hour, "4", False),
        (5, "US", "Snow Storm", None, "5", False),
        (None, "US", "Snow Storm", hour, "6", False),
    ]
    aligned_df = run_category_export(
        spark,
        tmp_path,
        write_table(tmp_path / "hourly.parquet", "interest_hourly", rows),
    )
    assert collect_sorted(aligned_df) == [
        ("weather", None, hour, [2]),
        ("weather", "US", hour, [None]),
    ]
