"""Parsers for raw feed files.

Each parser returns *records*: one row per line or JSON object, with file metadata, ``line_no``, the parsed fields
and a ``status``. Invalid rows are retained, so one pass serves the loaders, the quarantine and the audit:

- ``good``: a valid data row;
- ``rejected``: a malformed line, with its ``faulty_text``;
- ``broken``: an unparseable file, or a line of one, with its ``faulty_text``;
- ``skipped``: a header, an empty line or an empty array.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.functions.arrays import evaluate_once
from signalcast.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    LOTS_PATTERN,
    parse_search_interest,
    is_finite,
    parse_number,
)
from signalcast.functions.text import extract_partition_value, path_part
from signalcast.functions.times import bar_timestamp, parse_date, parse_timestamp
from signalcast.operators.rows import with_computed
from signalcast.sources.deliveries import FILE_COLUMNS, Delivery, FileFilter
from signalcast.sources.tables import SCHEMAS, to_ddl

GOOD = "good"
REJECTED = "rejected"
BROKEN = "broken"
SKIPPED = "skipped"

# Required headers in price and order files, mapped to their output column names.
PRICE_COLUMNS = {
    "<TICKER>": "ticker",
    "<DTYYYYMMDD>": "bar_date",
    "<TIME>": "bar_time",
    "<CLOSE>": "close_price",
}
ORDER_COLUMNS = {
    "Order": "order_id",
    "Command": "side",
    "Volume": "lots",
    "OpenTime": "open_time",
    "CloseTime": "close_time",
}
PAIR_LENGTH = 6

# A collector batch file name contains its category and lookback start time, with optional fractional seconds.
BATCH_NAME_PATTERN = (
    r"(?s)^News_(.+)_(\d{4}-\d\d-\d\d_\d\d_\d\d_\d\d(\.\d{1,6})?)\.json\z"
)
BATCH_TIME_FORMAT = "yyyy-MM-dd_HH_mm_ss[.SSSSSS]"

ARTICLE_FIELDS = SCHEMAS["news_articles"]
COLLECTED_FIELDS = {"category": "string", "batch_start": "timestamp", **ARTICLE_FIELDS}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
QUOTED_BRACE_PATTERN = r'"(\{|\\u007[bB])'


def _parse_batch_start(file_name: Column) -> Column:
    return F.try_to_timestamp(
        F.regexp_extract(file_name, BATCH_NAME_PATTERN, 2), F.lit(BATCH_TIME_FORMAT)
    )


def _has_whole_seconds(file_name: Column) -> Column:
    return _parse_batch_start(file_name).isNotNull() & (
        F.regexp_extract(file_name, BATCH_NAME_PATTERN, 3) == ""
    )


PRICE_FILES = FileFilter("prices")
ORDER_FILES = FileFilter("orders", "* Orders.csv")
HOURLY_FILES = FileFilter("hourly", "*.csv", path_depth=4)
DAILY_FILES = FileFilter("daily", "multiTimeline.csv", path_depth=5)
KEYWORD_FILES = FileFilter("keywords")
MERGED_FILES = FileFilter("news", "merged*.json")
BATCH_FILES = FileFilter("news", "News_*.json", name_check=_has_whole_seconds)
FRACTIONAL_BATCH_FILES = replace(
    BATCH_FILES, name_check=lambda name: _parse_batch_start(name).isNotNull()
)
COLLECTED_FILES = FileFilter("news", "part-*.json")


def filter_valid_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("status") == GOOD).drop("status", "faulty_text")


def select_with_load_order(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the valid rows and add a ``load_order`` sort key for last-write-wins deduplication."""
    return filter_valid_rows(records).select(
        *columns, F.struct("landed_at", "file_id", "line_no").alias("load_order")
    )


def faults(records: DataFrame) -> DataFrame:
    """Return the rejected lines and unparseable files, with their paths."""
    invalid_records = records.where(F.col("status").isin(REJECTED, BROKEN))
    return invalid_records.select(
        "file_id", "file_path", "status", "line_no", "faulty_text"
    )


def _build_records(
    lines: DataFrame,
    fields: Sequence[Column | str],
    is_valid: Column,
    is_broken: Column,
) -> DataFrame:
    is_data = (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
    status = (
        F.when(is_broken, BROKEN)
        .when(~is_data, SKIPPED)
        .when(is_valid, GOOD)
        .otherwise(REJECTED)
    )
    faulty_text = F.when(F.col("status").isin(REJECTED, BROKEN), F.col("line"))
    return lines.withColumn("status", status).select(
        *FILE_COLUMNS, "line_no", *fields, "status", faulty_text.alias("faulty_text")
    )


def _parse_columns_by_header(
    delivery: Delivery, file_filter: FileFilter, sep: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Parse delimited lines into one string column per required header in ``column_map``.

    ``is_whole`` flags lines whose field count matches the header; ``lacks_columns`` flags missing required headers.
    """

    def parse_header(header: Column) -> Column:
        header_names = F.split(header, sep)
        indices = F.array(
            *(
                F.array_position(header_names, name).cast("int") - 1
                for name in column_map
            )
        )
        return F.struct(F.size(header_names).alias("width"), indices.alias("places"))

    lines = with_computed(
        delivery.lines(file_filter, read_header=parse_header),
        cells=F.split("line", sep),
    )
    columns = {
        column: F.nullif(F.get("cells", F.col("header.places")[index]), F.lit(""))
        for index, column in enumerate(column_map.values())
    }
    width_matches = F.size("cells") == F.col("header.width")
    return lines.withColumns(
        {
            **columns,
            "is_whole": width_matches,
            "lacks_columns": F.array_contains("header.places", -1),
        }
    )


def price_records(delivery: Delivery) -> DataFrame:
    """Parse comma-separated minute bars by header name into ``ticker``, ``bar_ts`` and ``close_price``."""
    bars = _parse_columns_by_header(
        delivery, PRICE_FILES, ",", PRICE_COLUMNS
    ).withColumns(
        {
            "bar_date": parse_number(F.col("bar_date"), r"^\d{8}\z", "int"),
            "bar_time": parse_number(F.col("bar_time"), r"^\d{1,6}\z", "int"),
        }
    )
    parsed = with_computed(
        bars,
        bar_ts=bar_timestamp(F.col("bar_date"), F.col("bar_time")),
        close_price=parse_number(F.col("close_price"), DECIMAL_PATTERN, "double"),
    )
    is_valid = (
        F.col("ticker").isNotNull()
        & F.col("bar_ts").isNotNull()
        & is_finite(F.col("close_price"))
    )
    return _build_records(
        parsed,
        ["ticker", "bar_ts", "close_price"],
        F.col("is_whole") & is_valid,
        F.col("lacks_columns"),
    )


def order_records(delivery: Delivery) -> DataFrame:
    """Parse semicolon-separated orders by header name. The pair comes from the file name; times remain strings."""
    parsed = with_computed(
        _parse_columns_by_header(delivery, ORDER_FILES, ";", ORDER_COLUMNS),
        order_id=parse_number(F.col("order_id"), INTEGER_PATTERN, "bigint"),
        lots=parse_number(F.col("lots"), LOTS_PATTERN, SCHEMAS["trade_orders"]["lots"]),
    )
    pair = F.substring(path_part(F.col("file_path")), 1, PAIR_LENGTH).alias("pair")
    is_valid = F.col("order_id").isNotNull() & F.col("lots").isNotNull()
    return _build_records(
        parsed,
        [pair, *ORDER_COLUMNS.values()],
        F.col("is_whole") & is_valid,
        F.col("lacks_columns"),
    )


def _parse_interest_records(
    lines: DataFrame, num_fields: int, geo: Column, keyword: Column, **time_col: Column
) -> DataFrame:
    tokenized = with_computed(lines, cells=F.split("line", ","))
    parsed = with_computed(
        tokenized, **time_col, interest=parse_search_interest(F.get("cells", 1))
    )
    is_valid = (
        (F.size("cells") == num_fields)
        & F.col(*time_col).isNotNull()
        & F.col("interest").isNotNull()
    )
    is_partial = F.get("cells", 2).try_cast("boolean").alias("is_partial")
    fields = [
        geo.alias("geo"),
        keyword.alias("keyword"),
        *time_col,
        "interest",
        is_partial,
    ]
    return _build_records(parsed, fields, is_valid, F.lit(False))


def hourly_interest_records(delivery: Delivery) -> DataFrame:
    """Parse timestamp, interest and partial flag from ``<geo>/<keyword>.csv``. An invalid flag becomes null."""
    path = F.col("file_path")
    keyword = F.regexp_replace(path_part(path), r"\.csv\z", "")
    lines = delivery.lines(HOURLY_FILES)
    return _parse_interest_records(
        lines,
        3,
        path_part(path, 2),
        keyword,
        hour_ts=parse_timestamp(F.get("cells", 0)),
    )


def daily_interest_records(delivery: Delivery) -> DataFrame:
    """``<geo>/<keyword>/multiTimeline.csv`` with a preamble, a header, and the fields day and interest."""
    path = F.col("file_path")
    lines = delivery.lines(DAILY_FILES, heading_lines=2)
    return _parse_interest_records(
        lines,
        2,
        path_part(path, 3),
        path_part(path, 2),
        day_date=parse_date(F.get("cells", 0)),
    )


def keyword_records(delivery: Delivery) -> DataFrame:
    """Parse one lower-cased, untrimmed ``keyword`` per line. Deduplicate per file, keeping the first occurrence."""
    deduplicated = (
        delivery.lines(KEYWORD_FILES, heading_lines=0)
        .groupBy(*FILE_COLUMNS, "header_no", F.lower("line").alias("line"))
        .agg(F.min("line_no").alias("line_no"))
    )
    return _build_records(
        deduplicated, [F.col("line").alias("keyword")], F.lit(True), F.lit(False)
    )


def _parse_json_array(text: Column) -> Column:
    """Parse a JSON array into raw JSON strings, with null for each non-object element.

    Return null if ``text`` is not exactly one array. Elements remain strings at this stage so that a type
    mismatch nulls only the affected field rather than invalidating the whole file.
    """

    def parse_elements(json_text: Column) -> Column:
        # Spark's parser ignores content after the first value. To detect it, wrap the text in an outer array
        # with a trailing sentinel. The sentinel is a hash of the text, so the input cannot forge it.
        sentinel = F.md5(json_text)
        wrapped = F.concat(F.lit("["), json_text, F.lit(',["'), sentinel, F.lit('"]]'))
        parsed = F.from_json(wrapped, "array<array<string>>", STRICT_JSON_OPTIONS)
        return evaluate_once(
            parsed,
            lambda arrays: F.when(
                F.get(arrays, 1) == F.array(sentinel), F.get(arrays, 0)
            ),
        )

    def nullify_non_objects(items: Column) -> Column:
        # Parsed strings lose their quotes and could be mistaken for objects, so strip their leading brace
        # before checking element types.
        masked = parse_elements(F.regexp_replace(text, QUOTED_BRACE_PATTERN, '"'))
        sanitized_items = F.when(text.rlike(QUOTED_BRACE_PATTERN), masked).otherwise(
            items
        )
        return F.zip_with(
            items,
            sanitized_items,
            lambda item, sanitized: F.when(sanitized.startswith("{"), item),
        )

    return evaluate_once(parse_elements(text), nullify_non_objects)


def _parse_json_records(file_texts: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Explode each file's JSON array into one record per object, with its 1-based position in ``line_no``."""
    parsed = with_computed(file_texts, items=_parse_json_array(F.col("file_text")))
    flagged = parsed.withColumn(
        "faulty_text", F.when(F.col("items").isNull(), F.col("file_text"))
    )
    exploded = flagged.select(
        *FILE_COLUMNS, "faulty_text", F.posexplode_outer("items").alias("index", "item")
    )
    status = (
        F.when(F.col("faulty_text").isNotNull(), BROKEN)
        .when(F.col("item").isNotNull(), GOOD)
        .otherwise(SKIPPED)
    )
    return with_computed(exploded, article=F.from_json("item", to_ddl(fields))).select(
        *FILE_COLUMNS,
        (F.col("index") + 1).alias("line_no"),
        "article.*",
        status.alias("status"),
        "faulty_text",
    )


def article_records(
    delivery: Delivery,
    name_pattern: str = MERGED_FILES.name_pattern,
    fields: dict[str, str] = ARTICLE_FIELDS,
) -> DataFrame:
    """Parse JSON arrays of articles using the schema in ``fields``. A truncated file yields no articles."""
    return _parse_json_records(
        delivery.texts(replace(MERGED_FILES, name_pattern=name_pattern)), fields
    )


def batch_records(delivery: Delivery, fractional_seconds: bool = False) -> DataFrame:
    """Parse collector batches like ``article_records``, adding ``category`` and ``batch_start`` from the file name."""
    name = path_part(F.col("file_path"))
    file_filter = FRACTIONAL_BATCH_FILES if fractional_seconds else BATCH_FILES
    return _parse_json_records(delivery.texts(file_filter), ARTICLE_FIELDS).withColumns(
        {
            "category": F.regexp_extract(name, BATCH_NAME_PATTERN, 1),
            "batch_start": _parse_batch_start(name),
        }
    )


def collected_records(delivery: Delivery) -> DataFrame:
    """Parse the collection jobs' JSON Lines output, partitioned by category, into the ``batch_records`` fields."""
    line_items = _parse_json_array(F.concat(F.lit("["), "line", F.lit("]")))
    lines = with_computed(
        delivery.lines(COLLECTED_FILES, heading_lines=0), items=line_items
    )
    parsed = with_computed(
        lines, article=F.from_json(F.get("items", 0), to_ddl(COLLECTED_FIELDS))
    )
    is_valid = (F.size("items") == 1) & F.col("article").isNotNull()
    records = _build_records(parsed, ["article.*"], is_valid, F.lit(False))
    return records.withColumn(
        "category",
        F.nullif(extract_partition_value(F.col("file_path"), "category"), F.lit("")),
    )


def unmerged_records(delivery: Delivery, fractional_seconds: bool = False) -> DataFrame:
    """Union the collected articles from both formats: JSON array batch files and JSON Lines."""
    return batch_records(delivery, fractional_seconds).unionByName(
        collected_records(delivery)
    )


class FeedReader(NamedTuple):
    rule: FileFilter
    parse: Callable[[Delivery], DataFrame]


READERS = {
    "prices": FeedReader(PRICE_FILES, price_records),
    "orders": FeedReader(ORDER_FILES, order_records),
    "hourly": FeedReader(HOURLY_FILES, hourly_interest_records),
    "daily": FeedReader(DAILY_FILES, daily_interest_records),
    "keywords": FeedReader(KEYWORD_FILES, keyword_records),
    "articles": FeedReader(MERGED_FILES, article_records),
    "batches": FeedReader(BATCH_FILES, batch_records),
}
