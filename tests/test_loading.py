from __future__ import annotations

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from signalcast.plans import loading
from signalcast.sources import feeds, inputs
from signalcast.sources.deliveries import Folder, LandedFiles
from signalcast.sources.inputs import InputConfig
from signalcast.sources.saved import read_volume_csv
from signalcast.sources.tables import table_path
from tests import samples
from tests.building import utc_ts, create_df, collect_sorted, write_files, write_table
from tests.comparing import assert_same_rows

# Directory sources skip empty files and do not require a feed's files to be at a fixed depth.
FOLDER_FILES = {
    path: text
    for path, text in samples.RAW_FILES.items()
    if text and "shallow" not in path
}


@pytest.fixture(scope="module")
def zone(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("landing zone"), FOLDER_FILES)


def normalize_for_comparison(records_df):
    filtered_df = records_df.where(
        (records_df.status != feeds.SKIPPED) & ~records_df.faulty_text.eqNullSafe("")
    )
    return filtered_df.drop("file_id", "file_path", "landed_at")


@pytest.mark.parametrize("feed", feeds.READERS)
def test_directory_and_table_sources_yield_same_records(spark, zone, feed):
    rule, parse = feeds.READERS[feed]
    table_source = LandedFiles(
        create_df(spark, "landed_files", samples.make_landed_file_rows(FOLDER_FILES))
    )
    assert_same_rows(
        normalize_for_comparison(parse(Folder(spark, f"{zone}/{rule.feed}"))),
        normalize_for_comparison(parse(table_source)),
    )


@pytest.mark.parametrize("feed", ["prices", "daily", "keywords"])
def test_splitting_large_files_preserves_headers_and_line_numbers(
    spark, zone, setting, feed
):
    parse = feeds.READERS[feed].parse
    whole_file_records = normalize_for_comparison(
        parse(Folder(spark, f"{zone}/{feed}"))
    ).toArrow()
    setting("spark.sql.files.maxPartitionBytes", "16")
    assert_same_rows(
        normalize_for_comparison(
            parse(Folder(spark, f"{zone}/{feed}", whole_file_bytes=2))
        ),
        whole_file_records,
    )


def test_malformed_lines_and_files_are_quarantined_with_source_paths(
    spark, odd_dir, tmp_path
):
    loading.load_feed(
        spark, table_path(odd_dir, "landed_files"), "orders", str(tmp_path)
    )
    rejected_rows = collect_sorted(
        spark.read.parquet(str(tmp_path / "loaded_orders" / "status=rejected")),
        "file_path",
        "line_no",
        "faulty_text",
    )
    assert rejected_rows[-3:-1] == [
        ("orders/d1/AAABBBx Orders.csv", 8, "4;Buy;1,5;;"),
        ("orders/d1/AAABBBx Orders.csv", 9, "5;Buy;1;"),
    ]
    broken_df = spark.read.parquet(str(tmp_path / "loaded_orders" / "status=broken"))
    assert set(collect_sorted(broken_df, "file_path")) == {
        ("orders/d1/CCCDDD Orders.csv",)
    }


def test_article_file_pattern_is_configurable(spark, zone, tmp_path):
    articles_df = loading.load_feed(
        spark, f"{zone}/news", "articles", str(tmp_path), name_pattern="Merged_?.json"
    )
    assert articles_df.count() == 1


def test_directory_audit_matches_table_audit_and_writes_quarantine(
    spark, zone, tmp_path
):
    landed_path = write_table(
        tmp_path / "landed.parquet",
        "landed_files",
        samples.make_landed_file_rows(FOLDER_FILES),
    )
    table_audit_df = loading.audit(spark, landed_path, str(tmp_path / "table"))
    assert_same_rows(
        loading.audit(spark, zone, str(tmp_path)).drop("file_id"),
        table_audit_df.drop("file_id"),
    )
    quarantined_rows = collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "file_path",
        "status",
        "faulty_text",
    )
    assert (
        "news/d1/merged_cut.json",
        "broken",
        samples.RAW_FILES["news/d1/merged_cut.json"],
    ) in quarantined_rows
    assert ("prices/d1/faults.txt", "rejected", "X,20190230,0,1") in quarantined_rows


def test_merge_batches_compacts_files_idempotently(spark, tmp_path):
    def make_batch_files(hours: range) -> dict[str, str]:
        return {
            f"News_a_b_2019-01-01_{hour:02}_00_00.json": json.dumps(
                [{"article_id": hour}] * 3
            )
            for hour in hours
        }

    truncated_name = "News_a_2019-01-02_00_00_00.json"
    input_dir = write_files(
        tmp_path / "in", {**make_batch_files(range(12)), truncated_name: "[{"}
    )
    output_dir = str(tmp_path / "out")
    assert (
        loading.merge_batches(spark, input_dir, output_dir, file_bytes=1000).count()
        == 36
    )
    merged_arrays = [
        json.loads(file.read_bytes())
        for file in (tmp_path / "out" / "merged").rglob("merged*.json")
    ]
    assert 1 < len(merged_arrays) < 6 and sum(map(len, merged_arrays)) == 36

    assert loading.merge_batches(spark, input_dir, output_dir).count() == 36
    write_files(tmp_path / "in", make_batch_files(range(12, 14)))
    loading.merge_batches(spark, input_dir, output_dir)
    assert collect_sorted(
        inputs.read_articles(spark, f"{output_dir}/merged"), "article_id"
    ) == [(hour,) for hour in range(14) for _ in range(3)]
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/unreadable_batches"), "file_path"
    ) == [(f"{input_dir}/{truncated_name}",)]


def test_input_check_raises_with_missing_column_name(spark, odd_dir, tmp_path):
    input_config = InputConfig.under(odd_dir)
    pq.write_table(
        pq.read_table(input_config.orders).drop_columns("lots"),
        tmp_path / "orders.parquet",
    )
    with pytest.raises(
        ValueError, match=r"trade_orders at .* lacks the required column\(s\) lots"
    ):
        loading.check_inputs(
            spark, replace(input_config, orders=str(tmp_path / "orders.parquet"))
        )


def test_article_parser_requires_single_json_array_and_skips_non_objects(spark):
    paths = [f"news/d1/merged_{name}.json" for name in ("field", "pair", "texts")]
    table_source = LandedFiles(
        create_df(
            spark,
            "landed_files",
            samples.make_landed_file_rows(
                {path: samples.RAW_FILES[path] for path in paths}
            ),
        )
    )
    assert collect_sorted(
        feeds.article_records(table_source), "file_id", "line_no", "status", "title"
    ) == [
        (1, None, "broken", None),
        (2, None, "broken", None),
        *((3, line_no, "skipped", None) for line_no in (1, 2, 3)),
        (3, 4, "good", '{"{'),
    ]


def test_fractional_seconds_in_batch_names_are_opt_in(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"News_a_2019-01-01_06_00_00.123456.json": '[{"article_id": 1}]'},
    )
    with pytest.raises(ValueError, match="no file that can be read"):
        loading.merge_batches(spark, input_dir, str(tmp_path))
    merged_df = loading.merge_batches(
        spark, input_dir, str(tmp_path), fractional_seconds=True
    )
    assert collect_sorted(merged_df, "category", "batch_start") == [
        ("a", utc_ts("2019-01-01 06:00:00.123456"))
    ]


@pytest.mark.parametrize(
    "read",
    [
        inputs.read_bars,
        inputs.read_orders,
        inputs.read_articles,
        inputs.read_daily_interest,
        read_volume_csv,
    ],
)
def test_rejects_nonempty_directory_without_readable_files(spark, tmp_path, read):
    assert read(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="holds no"):
        read(spark, write_files(tmp_path, {"notes.txt": "something else"}))
