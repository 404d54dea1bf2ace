"""Updates produce the same table when applied out of order, incrementally, after a failure, or repeatedly."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from signalcast.defaults import PERIOD
from signalcast.period import HOUR
from signalcast.plans import updates
from signalcast.sources.inputs import InputConfig
from signalcast.sources.tables import table_path
from signalcast.storage.table import StoredTable
from tests import samples
from tests.building import utc_ts, collect_sorted, write_files, write_table
from tests.comparing import assert_same_rows, run_reference_sql
from tests.shuffling import recorded_shuffles
from tests.stopping import SimulatedFailure, stop_at_commit


@pytest.mark.parametrize(
    ("job", "history", "statement", "stored_table"),
    [
        (updates.upsert_bars, "price_bars", "upsert_price_bars", ""),
        (updates.upsert_interest, "interest_hourly", "upsert_hourly_interest", ""),
        (updates.refresh_labels, "price_bars", "refresh_price_labels", "/labels"),
    ],
)
def test_out_of_order_and_retried_batches_match_reference(
    spark, odd_dir, tmp_path, job, history, statement, stored_table
):
    files = samples.EDGE_CASE_TABLES["landed_files"]
    output_path = str(tmp_path / "out")
    newer_path, older_path = (
        write_table(tmp_path / f"{offset}.parquet", "landed_files", files[offset::2])
        for offset in (0, 1)
    )

    def run_batch(landed_path: str):
        return job(spark, landed_path, output_path, table_path(odd_dir, history))

    with stop_at_commit(2, f"{stored_table}/commits/"), pytest.raises(SimulatedFailure):
        run_batch(newer_path)
    assert StoredTable(spark, output_path + stored_table).read().count() > 0
    for landed_path in (newer_path, older_path, newer_path):
        result_df = run_batch(landed_path)
    assert_same_rows(result_df, run_reference_sql(statement, odd_dir))


def test_upserted_tables_serve_as_inputs(spark, odd_dir, tmp_path):
    raw_inputs = InputConfig.under(odd_dir)
    landed_path = table_path(odd_dir, "landed_files")
    updates.upsert_bars(spark, landed_path, f"{tmp_path}/bars", raw_inputs.bars)
    updates.refresh_volume(spark, raw_inputs.orders, f"{tmp_path}/volume")
    stored_inputs = InputConfig(
        bars=f"{tmp_path}/bars", saved_volume=f"{tmp_path}/volume"
    )
    expected = run_reference_sql("refresh_price_labels", odd_dir).drop_columns(
        ["old_label", "relabelled"]
    )
    assert_same_rows(
        stored_inputs.labels(spark, PERIOD).select(expected.column_names), expected
    )
    assert_same_rows(stored_inputs.volume(spark), raw_inputs.volume(spark))


def test_order_exports_out_of_order(spark, odd_dir, tmp_path):
    merge = partial(
        updates.upsert_order_states,
        spark,
        table_path(odd_dir, "trade_orders"),
        str(tmp_path),
    )
    merge(after="2019-03-01")
    merge(through="2019-03-01")
    assert_same_rows(
        merge(through="2019-02-01"), run_reference_sql("upsert_orders", odd_dir)
    )


def test_volume_refresh_does_not_double_count_exports(spark, odd_dir, tmp_path):
    refresh = partial(
        updates.refresh_volume,
        spark,
        table_path(odd_dir, "trade_orders"),
        str(tmp_path),
    )
    refresh(through="2019-03-01")
    with stop_at_commit(), pytest.raises(SimulatedFailure):
        refresh(after="2019-03-01")
    refresh(after="2019-03-03")
    assert_same_rows(refresh(), run_reference_sql("refresh_trade_volume", odd_dir))


def test_unchanged_keywords_are_not_recounted(spark, odd_dir, tmp_path):
    inputs = InputConfig.under(odd_dir)
    output_path = str(tmp_path / "counts")

    def refresh(articles_path: str, keyword_files: dict[str, str]):
        landed_path = write_table(
            tmp_path / "landed.parquet",
            "landed_files",
            samples.make_landed_file_rows(keyword_files),
        )
        return updates.refresh_counts(
            spark, articles_path, inputs.keywords, landed_path, output_path
        )

    initial_df = refresh(inputs.articles, {})
    assert_same_rows(
        initial_df.drop("change_kind"), run_reference_sql("news_term_matrix", odd_dir)
    )
    revised_df = refresh("never read", {"keywords/d1/keyword.txt": "WAR\nnever seen"})
    assert_same_rows(revised_df, initial_df.where("keyword = 'war'"))
    assert set(revised_df.inputFiles()) < set(initial_df.inputFiles())
    assert collect_sorted(refresh("never read", {"keywords/d2/keyword.txt": ""})) == []


def test_one_corrected_bar_rewrites_one_bucket_of_one_week(spark, tmp_path):
    days = [utc_ts("2019-01-01"), utc_ts("2019-01-08")]
    bars = samples.add_row_numbers(
        [samples.make_bar_row(f"PAIR{i}", day, 1.0) for i in range(20) for day in days]
    )
    history_path = write_table(tmp_path / "bars.parquet", "price_bars", bars)
    output_path = str(tmp_path / "table")
    before_df = updates.upsert_bars(
        spark,
        write_table(tmp_path / "none.parquet", "landed_files", []),
        output_path,
        history_path,
    )
    correction_path = write_files(
        tmp_path / "in", {"PAIR3.txt": f"{samples.PRICE_HEADER}\nPAIR3,20190108,0,2\n"}
    )
    after_df = updates.upsert_bars(spark, correction_path, output_path)
    (rewritten_file,) = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert spark.read.parquet(rewritten_file).count() < 10 and after_df.count() == 40
    assert collect_sorted(after_df.where("change_kind != 'kept'")) == [
        ("PAIR3", days[1], 2.0, "updated")
    ]


def upsert_interest_revisions(spark, base_dir, history_rows: list[tuple]):
    # Synthetic test data.
    revision_rows = samples.make_landed_file_rows(
        {"hourly/d1/US/war.csv": "date,war,isPartial\n2019-01-01 00:00:00,77,False\n"}
    )
    landed_path = write_table(
        base_dir / "landed.parquet", "landed_files", revision_rows * 2
    )
    history_path = write_table(
        base_dir / "hourly.parquet", "interest_hourly", history_rows
    )
    return updates.upsert_interest(
        spark, landed_path, str(base_dir / "table"), history_path
    )


def test_interest_is_shuffled_once_on_write_and_once_on_merge(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history_rows = samples.add_row_numbers(
        [
            ("US", "war", utc_ts("2019-01-01") + hour * HOUR, "1", False)
            for hour in range(120)
        ]
    )
    with recorded_shuffles() as shuffles:
        merged_df = upsert_interest_revisions(spark, tmp_path, history_rows)
    assert [n_rows for n_rows in shuffles if n_rows > 100] == [120, 121]
    assert (merged_df.count(), len(merged_df.inputFiles())) == (120, 1)
    assert "part" not in StoredTable(spark, str(tmp_path / "table")).read().columns


@pytest.mark.parametrize("outgrown", [False, True])
def test_interest_upsert_handles_null_keys_and_duplicate_rows(
    spark, tmp_path, monkeypatch, outgrown
):
    if outgrown:
        monkeypatch.setattr("signalcast.storage.table.MAX_GATHERED_BYTES", 0)
    hour = utc_ts("2019-01-01")
    history_rows = [
        (1, "US", "war", hour, "1", False),
        (2, None, "war", hour, "2", None),
        (3, None, "war", hour, "3", True),
        (4, None, "war", hour, None, False),
        *[(5, "US", "war", None, "5", False)] * 2,
        (None, "US", None, hour, "6", False),
    ]
    assert collect_sorted(upsert_interest_revisions(spark, tmp_path, history_rows)) == [
        (None, "war", hour, 3, None),
        ("US", None, hour, None, None),
        ("US", "war", None, 5, None),
        ("US", "war", hour, 77, 1),
    ]


def test_order_range_partitions_stay_balanced_with_outlier_id_and_growth(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "MIN_ORDERS_PER_RANGE", 200)

    def upsert_and_count_by_file(filename: str, order_ids: list[int]) -> dict[str, int]:
        exports_path = write_table(
            tmp_path / filename,
            "trade_orders",
            [samples.make_order_row(i, "Buy", "1", None) for i in order_ids],
        )
        orders_df = updates.upsert_order_states(
            spark, exports_path, str(tmp_path / "table")
        )
        return dict(collect_sorted(orders_df.groupBy(F.input_file_name()).count()))

    initial_counts = upsert_and_count_by_file("first.parquet", [*range(2000), 2**62])
    final_counts = upsert_and_count_by_file("later.parquet", list(range(2000, 4000)))
    assert (sum(initial_counts.values()), sum(final_counts.values())) == (2001, 4001)
    assert (
        max(*initial_counts.values(), *final_counts.values()) < 500
        and len(initial_counts.keys() - final_counts.keys()) == 1
    )
