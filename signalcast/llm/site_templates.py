"""Extract the main text of web pages by removing boilerplate that recurs across pages of the same host.

``html_blocks`` removes elements marked up as menus, ads and similar, even when they vary from page to page.
Counting subtrees per host then detects the template content that has no such markup.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.batches import Batches, map_batches, split_batches
from signalcast.llm.frames import join_lookup, materialize
from signalcast.llm.html_blocks import extract_content_blocks
from signalcast.llm.text import null_to_empty

MIN_PAGES = 5
MIN_PAGE_FRACTION = 0.5
SLICE_BYTES = 2 * 2**20
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

PARSED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(pa.int64()),
    }
)


def extract_host(url: Column | str) -> Column:
    return F.nullif(F.regexp_extract(F.lower(url), HOST_PATTERN, 1), F.lit(""))


def _parse(batches: Batches) -> Batches:
    for batch in split_batches(batches, "html", SLICE_BYTES):
        blocks, subtrees = zip(
            *(
                extract_content_blocks(html.decode(errors="replace"))
                for html in batch["html"].to_pylist()
            )
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], blocks, subtrees],
            schema=PARSED_PAGE_SCHEMA,
        )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``page_id``, ``url``, ``host``, text ``blocks`` and the hashes of their ``subtrees``."""
    html = null_to_empty("html").cast("binary")
    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    return map_batches(
        input_df.toDF("page_id", "url", "html"), _parse, PARSED_PAGE_SCHEMA
    ).withColumn("host", extract_host("url"))


def find_templates(
    parsed_df: DataFrame,
    min_pages: int = MIN_PAGES,
    min_fraction: float = MIN_PAGE_FRACTION,
) -> DataFrame:
    """Return each host's ``template``: the subtrees found on at least ``min_pages`` and ``min_fraction`` of its pages.

    Pages with identical blocks are deduplicated so that a frequently crawled article is not mistaken for a template.
    Counts are keyed by subtree to avoid skew from large hosts. Template size is bounded by the host's average number
    of blocks per page divided by ``min_fraction``.
    """
    if min_pages < 2 or not 0 < min_fraction <= 1:
        raise ValueError(
            "a template needs min_pages of at least 2 and a min_share in (0, 1]"
        )
    valid_df = parsed_df.filter(F.col("host").isNotNull() & (F.size("subtrees") > 0))
    deduped_df = materialize(
        valid_df.select(
            "host", F.array_distinct("subtrees").alias("subtrees")
        ).distinct(),
        "layouts",
    )
    hosts_df = (
        deduped_df.groupBy("host")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    counts_df = (
        deduped_df.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    candidates_df = join_lookup(
        counts_df.filter(F.col("count") >= min_pages),
        materialize(hosts_df, "hosts"),
        ["host"],
        spread_by="subtree",
    )
    boilerplate_df = candidates_df.filter(
        F.col("count") >= min_fraction * F.col("n_pages")
    )
    return boilerplate_df.groupBy("host").agg(
        F.collect_list("subtree").alias("template")
    )


def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_fraction: float = MIN_PAGE_FRACTION,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one block per line) and ``n_chars`` for each row of ``pages``.

    The full HTML is parsed once, regardless of length, depth or malformed nesting. Null HTML and template-only pages
    produce empty text. A subtree exactly at both thresholds is removed. A page whose URL is null or has no host is
    cleaned using its markup only, and null ids are passed through. Duplicate rows are preserved, extra columns are
    ignored, and empty input produces empty output.
    """
    parsed_df = materialize(parse_pages(pages), "page-blocks")
    templates_df = materialize(
        find_templates(parsed_df, min_pages, min_fraction), "templates"
    )

    def is_main_content(_: Column, index: Column) -> Column:
        return ~F.coalesce(
            F.array_contains("template", F.get("subtrees", index)), F.lit(False)
        )

    joined_df = join_lookup(
        parsed_df, templates_df, ["host"], spread_by="page_id", how="left"
    )
    texts_df = joined_df.select(
        "page_id",
        "url",
        F.array_join(F.filter("blocks", is_main_content), "\n").alias("text"),
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
