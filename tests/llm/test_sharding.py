from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from signalcast.llm import queries, sharding
from tests.building import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(n_shards))
        - min(sizes[shard] for shard in range(n_shards))
        <= 1
    )


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_dimensions, bits):
    axis_names = [f"axis{axis}" for axis in range(n_dimensions)]
    cells_df = create_df(
        spark,
        ", ".join(f"{name} int" for name in axis_names),
        list(product(range(2**bits), repeat=len(axis_names))),
    )
    curve_points = collect_sorted(
        cells_df.select(
            sharding.hilbert_index([F.col(name) for name in axis_names], bits),
            *axis_names,
        )
    )
    assert [point[0] for point in curve_points] == list(
        range(2 ** (bits * n_dimensions))
    )
    assert all(
        sum(abs(a - b) for a, b in zip(point[1:], next_point[1:])) == 1
        for point, next_point in pairwise(curve_points)
    )


def test_filter_on_any_single_dimension_prunes_most_shards(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(2, id % 64) AS skewed", "char(48 + id DIV 64) AS letter"
    )
    output_dir = str(tmp_path / "shards")
    sharding.write_shards(docs_df, output_dir, ["skewed", "letter"], 64)
    for bounds in ({"skewed": (2.0**9, 2.0**14)}, {"letter": ("a", "f")}):
        assert len(sharding.find_overlapping_shards(spark, output_dir, bounds)) <= 20
        assert sharding.read_shards(spark, output_dir, bounds).count() == 6 * 64


def test_size_hint_balances_partitions_without_changing_shard_assignments(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 400, 50000, 200) AS n_chars"
    )
    hinted_df = sharding.assign_shards(
        docs_df, ["n_chars"], 4, size_hint="n_chars"
    ).checkpoint()
    partition_sizes = [
        size
        for _, size in collect_sorted(
            hinted_df.groupBy(F.spark_partition_id()).sum("n_chars")
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert collect_sorted(hinted_df) == collect_sorted(
        sharding.assign_shards(docs_df, ["n_chars"], 4)
    )


@pytest.mark.parametrize(
    ("rows", "n_shards"),
    [(EDGE_CASE_DOCUMENTS * 3, 5), (EDGE_CASE_DOCUMENTS, 40), ([], 3)],
)
def test_edge_case_documents_with_conflicting_columns_round_trip(
    spark, tmp_path, rows, n_shards
):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    output_dir = str(tmp_path / "shards")
    sharding.write_shards(
        docs_df.withColumn("Shard", F.lit("old")),
        output_dir,
        queries.SHARD_DIMENSIONS,
        n_shards,
    )
    stored_df = sharding.read_shards(spark, output_dir)
    assert collect_sorted(stored_df.drop("shard", "slot")) == collect_sorted(docs_df)
    assert_shards_balanced_and_contiguous(
        collect_sorted(stored_df, "shard", "slot"), n_shards
    )


def test_sample_data_round_trips_through_forty_balanced_shards(spark, medium_dir):
    stored_df = queries.hilbert_shards(spark, medium_dir)
    rows = collect_sorted(
        queries.load(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert collect_sorted(stored_df.drop("shard", "slot")) == expected
    assert_shards_balanced_and_contiguous(
        collect_sorted(stored_df, "shard", "slot"), 40
    )
