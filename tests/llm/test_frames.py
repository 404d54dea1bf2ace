from __future__ import annotations

from pyspark.sql import functions as F

from signalcast.llm.frames import join_lookup, materialize
from signalcast.llm.ranges import with_row_index
from tests.building import create_df, collect_sorted


def get_max_partition_size(df) -> int:
    return max(
        count for _, count in collect_sorted(df.groupBy(F.spark_partition_id()).count())
    )


def test_non_broadcast_join_salts_skewed_key(spark, nothing_broadcast, setting):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 10 THEN string(id) END AS key", "'theirs' AS salt"
    )
    lookup_df = create_df(
        spark, "key string, value int", [(None, 0), ("1", 1), ("unused", 2)]
    )
    joined_df = join_lookup(df, lookup_df, ["key"], spread_by="id", how="left")
    assert joined_df.columns == ["id", "key", "salt", "value"]
    assert collect_sorted(joined_df.groupBy("value").count()) == [
        (None, 9),
        (0, 2990),
        (1, 1),
    ]
    assert get_max_partition_size(joined_df) < 1600


def test_non_broadcast_join_shuffles_each_side_once_with_mismatched_key_types(
    spark, nothing_broadcast, capsys
):
    df = spark.range(3000).selectExpr("id", "int(if(id % 3 = 0, 1, id)) AS key")
    lookup_df = (
        spark.range(1, 3000)
        .union(spark.range(2**40, 2**40 + 1))
        .selectExpr("id AS key", "-id AS value")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], spread_by="id")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert collect_sorted(joined_df) == [
        (row_id, key, -key) for row_id, key in collect_sorted(df)
    ]
    assert (
        collect_sorted(join_lookup(df.limit(0), lookup_df, ["key"], spread_by="id"))
        == []
    )


def test_row_index_follows_sort_order_and_splits_skewed_key_across_partitions(spark):
    df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 4 = 0 THEN id % 7 END AS key"
    )
    indexed_df = with_row_index(df, ["key", "id"])
    assert [
        row[-1] for row in collect_sorted(indexed_df, "key", "id", "position")
    ] == list(range(4000))
    assert get_max_partition_size(indexed_df) < 800


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
