"""DataFrame helpers for materializing intermediate results and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from signalcast.functions.arrays import array_literal
from signalcast.storage.workspace import new_temp_path

BROADCAST_BYTES = 16 * 2**20
ROW_OVERHEAD_BYTES = 32
# Several splits can hash to the same partition, so keep them smaller than an average partition.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 2**14
HASH_BUCKETS_PER_SPLIT = 8


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = new_temp_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _estimate_value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(field.name).cast("long"), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 8 + 8 * F.coalesce(F.array_size(field.name).cast("long"), F.lit(0))
    return F.lit(8)


def can_broadcast(df: DataFrame) -> bool:
    """Estimate whether a materialized table of scalars and numeric arrays fits within ``BROADCAST_BYTES``."""
    row_bytes = sum(map(_estimate_value_bytes, df.schema), F.lit(ROW_OVERHEAD_BYTES))
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, a materialized table with one row per key, using null-safe equality.

    If the lookup table is too large to broadcast, each side is shuffled once. Hot keys are then salted using the
    ``spread_by`` column, and only their lookup rows are replicated.
    """
    if can_broadcast(lookup):
        return _join_null_safe(rows, F.broadcast(lookup), keys, how)
    salt_col = unique_column_name(rows, "salt")
    n_salts = _estimate_salt_count(rows, keys)
    salted = rows.withColumn(salt_col, F.pmod(F.hash(spread_by), n_salts))
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _join_null_safe(salted, replicated, [*keys, salt_col], how).drop(salt_col)


def _estimate_salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate the number of salts per join key by counting all ``rows`` in a bounded number of hash buckets.

    Buckets far outnumber splits, so non-skewed keys stay unsplit, and few of them share a bucket with a hot key.
    """
    n_splits = min(SPLITS_PER_PARTITION * get_shuffle_partitions(rows), MAX_SPLITS)
    n_buckets = HASH_BUCKETS_PER_SPLIT * n_splits
    # Cast to the key types of ``rows``, because equal numbers of different types hash differently.
    typed_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    bucket = F.pmod(F.xxhash64(*typed_keys), n_buckets).cast("int")
    counts = dict(rows.groupBy(bucket.alias("slot")).count().collect())
    split_size = sum(counts.values()) // n_splits + 1
    return F.get(
        array_literal(
            [counts.get(i, 0) // split_size + 1 for i in range(n_buckets)], "array<int>"
        ),
        bucket,
    )


def _join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: unique_column_name(rows, f"matched_{key}") for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Return rows whose ``doc_id`` is (``how="semi"``) or is not (``"anti"``) in the materialized ``lookup`` table."""
    id_col = unique_column_name(docs, "listed_id")
    ids = lookup.select(F.col("doc_id").alias(id_col))
    return docs.join(
        F.broadcast(ids) if can_broadcast(ids) else ids,
        F.col("doc_id") == F.col(id_col),
        how,
    )


def apply_dedup_flags(
    docs: DataFrame,
    flags: DataFrame,
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Filter ``docs`` by the ``kept`` flags from deduplication, preserving its columns.

    Rows with a duplicate or null id cannot be identified by id alone. Unless all of them are dropped, ``resolve``
    receives those rows and their flags, and returns the rows to keep.
    """
    is_null_id = F.col("doc_id").isNull()
    id_stats = flags.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    excluded_ids = materialize(
        id_stats.filter(~F.col("kept") | (F.col("n_rows") > 1) | is_null_id),
        "dropped-ids",
    )
    retained = filter_by_id(docs.filter(~is_null_id), excluded_ids, "anti")
    ambiguous_ids = excluded_ids.filter("kept")
    if ambiguous_ids.isEmpty():
        return retained
    ambiguous_dfs = (
        filter_by_id(df, ambiguous_ids, "semi").union(df.filter(is_null_id))
        for df in (docs, flags)
    )
    return retained.union(resolve(*ambiguous_dfs))
