"""Readers for saved wide-format hourly CSV tables, whose columns vary by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.text import split_csv_line, extract_partition_value, path_part
from signalcast.operators.rows import with_computed
from signalcast.operators.signals import SCORE_SUFFIX
from signalcast.sources.deliveries import FileFilter, Folder
from signalcast.storage import files

NULL_VALUES = ("", "nan", "NaN")

# File name prefixes that identify a pair (e.g. EURUSD) or a region (e.g. US or US-NY).
OWNER_NAME_PATTERNS = {
    "pair": r"^[A-Z]{6}(?![A-Z])",
    "geo": r"^[A-Z]{2}(-[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}


def read_wide_csv(
    spark: SparkSession, path: str, key_col: str, default_key: str | None = None
) -> DataFrame:
    """Unpivot CSV files at or under ``path`` to ``(owner_name, hour_ts, signal_name, signal_value)``, skipping nulls.

    The first column is the hour, regardless of its header. ``owner_name`` is the file's value for ``key_col``
    (``pair`` or ``geo``), taken from a ``<key_col>=<value>`` partition folder, ``default_key`` or the file name, in
    that order. Raises ``ValueError`` if it cannot be determined.
    """
    file_path = F.col("file_path")
    folder = Folder(spark, path)
    key_from_name = F.nullif(
        F.regexp_extract(path_part(file_path), OWNER_NAME_PATTERNS[key_col], 0),
        F.lit(""),
    )
    key_value = F.coalesce(
        extract_partition_value(file_path, key_col), F.lit(default_key), key_from_name
    )
    is_csv = (
        file_path.endswith(".csv")
        | extract_partition_value(file_path, key_col).isNotNull()
        | files.is_file(spark, path)
    )

    agg_exprs = (
        F.count("*"),
        F.count_if(is_csv),
        F.min(F.when(is_csv & key_value.isNull(), file_path)),
    )
    n_files, n_csv_files, file_without_key = folder.listing().agg(*agg_exprs).first()
    if n_files and not n_csv_files:
        raise ValueError(f"{path} holds no CSV file")
    if file_without_key:
        raise ValueError(
            f"cannot tell the {key_col} of {file_without_key}; give it as as_{key_col}"
        )

    lines = folder.lines(
        FileFilter("", name_check=lambda _: is_csv),
        read_header=lambda text: F.struct(
            key_value.alias("owner_name"), split_csv_line(text).alias("names")
        ),
    )
    df = with_computed(
        lines.where((F.col("line_no") > F.col("header_no")) & (F.col("line") != "")),
        hour_ts=F.substring_index("line", ",", 1).cast("timestamp"),
    )
    cells = df.select(
        "header",
        "hour_ts",
        F.posexplode(F.split("line", ",")).alias("position", "cell"),
    )
    return cells.where(
        (F.col("position") > 0) & ~F.col("cell").isin(*NULL_VALUES)
    ).select(
        "header.owner_name",
        "hour_ts",
        F.get("header.names", "position").alias("signal_name"),
        F.col("cell").cast("double").alias("signal_value"),
    )


def read_volume_csv(
    spark: SparkSession, path: str, as_pair: str | None = None
) -> DataFrame:
    """Read saved hourly volume as ``(pair, hour_ts, volume_sell, volume_buy)``, matching sides by header suffix."""
    volume_aggs = [
        F.max(
            F.when(F.lower("signal_name").endswith(side), F.col("signal_value"))
        ).alias(f"volume_{side}")
        for side in ("sell", "buy")
    ]
    cells = read_wide_csv(spark, path, "pair", as_pair)
    return cells.groupBy(F.col("owner_name").alias("pair"), "hour_ts").agg(*volume_aggs)


def read_scores_csv(
    spark: SparkSession, path: str, as_geo: str | None = None
) -> DataFrame:
    """Read saved interest scores as ``(geo, keyword, hour_ts, score)``."""
    return read_wide_csv(spark, path, "geo", as_geo).select(
        F.col("owner_name").alias("geo"),
        F.regexp_replace("signal_name", rf"{SCORE_SUFFIX}\z", "").alias("keyword"),
        "hour_ts",
        F.col("signal_value").alias("score"),
    )
