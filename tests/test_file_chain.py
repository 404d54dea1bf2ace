"""End-to-end tests from raw files to features. All input files are synthetic."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from signalcast.period import Period
from signalcast.plans.file_chain import FileNames, features_from_files
from signalcast.plans.interest import INTEREST_SCORES, write_scores
from signalcast.sources.inputs import InputConfig
from signalcast.sources.saved import read_scores_csv
from signalcast.storage import sinks
from tests.building import utc_ts, read_csv_rows, collect_sorted, write_files
from tests.comparing import assert_same_rows
from tests.samples import CLOSED_ORDER_CLOSE_TIME, ORDER_HEADER, PRICE_HEADER

PERIOD = Period("2019-01-01 00:00", "2019-01-01 02:00")
RAW_FILES = {
    "bars/AAABBB.txt": f"{PRICE_HEADER}\nAAABBB,20190101,0,1\nAAABBB,20190101,10000,4\nAAABBB,20190101,20000,3\n",
    "orders/AAABBB Orders.csv": f"{ORDER_HEADER}\n1;Buy;0.5;1/1/2019 8:15:00 AM;{CLOSED_ORDER_CLOSE_TIME}\n",
    "interest_hourly/Snow.csv": "date,Snow,isPartial\n2019-01-01 01:00:00,3,False\n",
    "interest_daily/Snow/multiTimeline.csv": "Category: All\n\nDay,Snow\n2019-01-01,50\n2019-01-02,1\n",
}


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> InputConfig:
    """Input config with one directory per raw feed; the interest feeds have no region subdirectories."""
    raw_dir = write_files(tmp_path_factory.mktemp("raw"), RAW_FILES)
    return InputConfig(
        **{feed_dir.name: str(feed_dir) for feed_dir in Path(raw_dir).iterdir()}
    )


@pytest.fixture(scope="module")
def chain(spark, raw, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("chain")
    file_names = FileNames(volume_suffix="_hourly.csv", scores="weighted")
    return output_dir, features_from_files(
        spark, str(output_dir), None, replace(raw, as_geo="US"), file_names, PERIOD
    )


def build_movement_features(spark, inputs: InputConfig):
    return inputs.movement_signals(spark, PERIOD).lag_features().drop("return_scaled")


def test_pipeline_features_match_hand_computed_values(spark, raw, chain):
    _, features_df = chain
    ticker, hour, label, values = collect_sorted(features_df)[-1]
    nonzero_features = {
        name: value
        for name, value in zip(features_df.schema["features"].metadata["names"], values)
        if value
    }
    assert (ticker, hour, label) == ("AAABBB", utc_ts("2019-01-01 02:00"), 0)
    assert nonzero_features == {
        "return_scaled_1": -0.25,
        "Snow_score_1": 150,
        "volume_buy_1": 50_000,
        "return_scaled_2": 0.75,
    }
    assert_same_rows(
        build_movement_features(spark, replace(raw, as_geo="US")), features_df
    )


def test_single_saved_files_load_with_inferred_or_explicit_pair_and_geo(
    spark, raw, chain, tmp_path
):
    output_dir, features_df = chain
    volume_path = shutil.copy(
        output_dir / "volume" / "pair=AAABBB" / "AAABBB_hourly.csv", tmp_path
    )
    scores_path = shutil.copy(
        output_dir / "interest_scores" / "geo=US" / "weighted", tmp_path
    )
    saved_inputs = InputConfig(
        raw.bars, saved_volume=volume_path, saved_interest=scores_path, as_geo="US"
    )
    assert_same_rows(build_movement_features(spark, saved_inputs), features_df)

    renamed_inputs = replace(
        saved_inputs,
        saved_volume=str(shutil.copy(volume_path, tmp_path / "volume.csv")),
    )
    assert_same_rows(
        build_movement_features(spark, replace(renamed_inputs, as_pair="AAABBB")),
        features_df,
    )
    for ambiguous_inputs, missing_option in (
        (renamed_inputs, "as_pair"),
        (replace(saved_inputs, as_geo=None), "as_geo"),
        (raw, "as_geo"),
    ):
        with pytest.raises(ValueError, match=missing_option):
            build_movement_features(spark, ambiguous_inputs)


def test_writes_one_csv_with_header_per_region_regardless_of_partitioning(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Simulate large tables: plan shuffle joins and let AQE convert them to broadcast joins at runtime.
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    hourly_df = spark.range(96).select(
        F.explode(F.lit(["GB", "US"])).alias("geo"),
        F.lit("Snow").alias("keyword"),
        F.timestamp_seconds(F.col("id") * 3600).alias("hour_ts"),
        F.col("id").cast("int").alias("interest"),
        F.col("id").alias("load_order"),
    )
    daily_df = hourly_df.withColumn("day_date", F.to_date("hour_ts")).drop("hour_ts")
    scores_df = write_scores(hourly_df, daily_df, str(tmp_path), "scores.csv")

    written_files = sorted(
        f"{path.parent.name}/{path.name}" for path in tmp_path.rglob("*.csv")
    )
    assert written_files == ["geo=GB/scores.csv", "geo=US/scores.csv"]
    reloaded_df = read_scores_csv(spark, f"{tmp_path}/{INTEREST_SCORES}")
    assert_same_rows(reloaded_df, scores_df.select(*reloaded_df.columns))


def test_adaptive_broadcast_join_does_not_split_wide_csv(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    geo_col = (F.col("id") % 2).cast("string").alias("geo")
    headers_df = spark.range(2).select(geo_col, F.array(F.lit("Snow")).alias("names"))
    hourly_df = spark.range(400).select(
        geo_col,
        F.timestamp_seconds("id").alias("hour_ts"),
        F.array("id").alias("values"),
    )
    sinks.write_wide_csv(
        hourly_df.join(headers_df, "geo"),
        headers_df,
        str(tmp_path),
        "wide",
        ["geo"],
        monthly=False,
    )
    header, *rows = read_csv_rows(tmp_path / "wide" / "geo=0")
    assert header == ["hour", "Snow"] and len(rows) == 200
