from __future__ import annotations

import pyarrow.parquet as pq

from signalcast.operators.orders import OrderFormat, closed_orders
from signalcast.plans.orders import save_closed_orders, save_volume
from signalcast.sources.saved import read_volume_csv
from tests.building import (
    utc_ts,
    read_csv_rows,
    create_df,
    collect_sorted,
    write_files,
    write_table,
)
from tests.comparing import assert_same_rows
from tests.samples import make_order_row

# Synthetic test data.
ORDER_CSV = """Order;Command;Volume;OpenTime;CloseTime
3;Buy;0.5;1/2/2019 9:15:00 AM;1/2/2019 1:00:00 PM
1;Buy;0.25;1/2/2019 9:59:59 AM;1/2/2019 1:00:00 PM
2;Sell;1;1/2/2019 9:00:00 AM;1/2/2019 1:00:00 PM
4;Sell;2;1/2/2019 10:00:00 AM;1/2/2019 1:00:00 PM
5;Buy;7;1/2/2019 9:30:00 AM;1/1/0001 12:00:00 AM
6;Buy;0.01;1/2/2019 12:30:00 AM;1/2/2019 1:00:00 PM
"""


def test_volume_from_order_files_is_partitioned_by_pair(spark, tmp_path):
    volume_df = save_volume(
        spark,
        write_files(tmp_path / "in", {"AAABBB Orders.csv": ORDER_CSV}),
        str(tmp_path),
    )
    assert read_csv_rows(tmp_path / "volume" / "pair=AAABBB") == [
        ["hour", "volume_sell", "volume_buy"],
        ["2019-01-01 17:00:00", "", "1000.0"],
        ["2019-01-02 02:00:00", "100000.0", "75000.0"],
        ["2019-01-02 03:00:00", "200000.0", ""],
    ]
    assert_same_rows(read_volume_csv(spark, str(tmp_path / "volume")), volume_df)


def test_rerun_overwrites_only_volume_output(spark, tmp_path):
    output_dir = write_files(tmp_path / "out", {"notes.txt": "keep me"})
    for pair in ("AAABBB", "CCCDDD"):
        save_volume(
            spark,
            write_files(tmp_path / pair, {f"{pair} Orders.csv": ORDER_CSV}),
            output_dir,
        )
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "out" / "volume").glob("pair=*")
    ] == ["pair=CCCDDD"]
    assert (tmp_path / "out" / "notes.txt").exists()


def test_parses_custom_order_format(spark):
    order_format = OrderFormat(
        "yyyy.MM.dd HH:mm",
        "1970.01.01 00:00",
        hour_offset=2,
        lot_size=1000,
        buy="long",
        sell="short",
    )
    rows = [
        make_order_row(1, "short", "1.5", "2019.01.01 23:00", "2019.01.02 00:30"),
        make_order_row(2, "long", "1", "2019.01.01 23:00", "1970.01.01 00:00"),
        make_order_row(3, "Buy", "1", "2019.01.01 23:00", "2019.01.02 00:30"),
    ]
    expected_timestamps = [
        utc_ts(f"2019-01-02 {time}") for time in ("01:00", "02:30", "02:00", "03:00")
    ]
    assert collect_sorted(
        closed_orders(create_df(spark, "trade_orders", rows), order_format)
    ) == [(1, "AAABBB", 0, 1, 1500, *expected_timestamps)]


def test_large_pair_is_split_across_files_sorted_by_order_id(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    order_ids = [i * 37 % 500 for i in range(500)]
    source_path = write_table(
        tmp_path / "in.parquet",
        "trade_orders",
        [
            make_order_row(order_id, "Buy", "1", "1/2/2019 9:15:00 AM")
            for order_id in order_ids
        ],
    )
    save_closed_orders(spark, source_path, str(tmp_path))
    files = sorted((tmp_path / "closed_orders" / "pair=AAABBB").glob("*.parquet"))
    assert len(files) > 1
    assert [
        order_id
        for file in files
        for order_id in pq.ParquetFile(file).read()["order_id"].to_pylist()
    ] == sorted(order_ids)
