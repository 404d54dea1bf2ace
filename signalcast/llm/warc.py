"""Write pages as WARC files and read web archives back, tolerating corrupt data."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.llm.batches import (
    Batches,
    iter_rows,
    rows_to_batches,
    map_batches,
    split_batches,
)
from signalcast.llm.frames import join_lookup, materialize
from signalcast.llm.task_files import (
    create_folder,
    open_file,
    partition_file_name,
    publishing,
)
from signalcast.llm.text import null_to_empty
from signalcast.llm.warc_records import (
    GZIP_WBITS,
    ArchiveReader,
    Gap,
    Record,
    serialize_record,
    recover_records,
)

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3
SLICE_BYTES = 4 * 2**20
PLACEHOLDER_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

WRITE_STATS_SCHEMA = pa.schema({"n_records": pa.int64()})
LOCATION_FIELDS = {"archive": pa.string(), "start": pa.int64(), "end": pa.int64()}
CONTENT_FIELDS = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to_record": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
ENTRY_SCHEMA = pa.schema(
    {"kind": pa.string(), **LOCATION_FIELDS, "reason": pa.string(), **CONTENT_FIELDS}
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write_file(folder_uri: str, date: str, gzip: bool, batches: Batches) -> Batches:
    records = (
        _build_page_record(date, *page)
        for page in iter_rows(split_batches(batches, "payload", SLICE_BYTES))
    )
    if (first_record := next(records, None)) is None:
        return
    n_records = 0
    with publishing(
        folder_uri, partition_file_name(".warc.gz" if gzip else ".warc")
    ) as stream:
        for record in chain([first_record], records):
            stream.write(
                zlib.compress(record, GZIP_LEVEL, GZIP_WBITS) if gzip else record
            )
            n_records += 1
    yield pa.record_batch([[n_records]], schema=WRITE_STATS_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip: bool = True,
) -> int:
    """Write one record per page to a new ``folder``, one file per task, and return the record count.

    Identical HTML payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records that reference it and omit the payload. A page with a
    null id is always a response.

    HTML is never truncated, and null HTML is stored as empty. A null or empty URL becomes ``about:blank``; spaces
    and control characters in URLs are percent-encoded. Duplicate rows produce duplicate records, other columns are
    ignored, and empty input produces an empty folder.
    """
    folder_uri = create_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    hashed_pages = payloads.withColumn("digest", F.sha2("payload", 256))

    dedup_candidates = hashed_pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    )
    id_ranges = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    duplicates = materialize(
        id_ranges.filter(F.col("first_id") < F.col("last_id")).drop("last_id"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias(
        "revisits"
    )
    joined = join_lookup(
        hashed_pages, duplicates, ["digest"], spread_by="page_id", how="left"
    )
    records = joined.select("page_id", "url", "payload", "digest", refers_to)
    write_stats = map_batches(
        records, partial(_write_file, folder_uri, date, gzip), WRITE_STATS_SCHEMA
    )
    return write_stats.select(F.sum("n_records")).first()[0] or 0


def _entry_to_row(uri: str, entry: Record | Gap) -> tuple:
    if isinstance(entry, Gap):
        return (
            "gap",
            uri,
            entry.start,
            entry.end,
            entry.reason,
            *[None] * len(CONTENT_FIELDS),
        )
    fields = entry.fields
    page_id = entry.fields.get("page-id", "")
    has_valid_id = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    content = (
        fields["warc-type"],
        fields["warc-record-id"],
        fields.get("warc-refers-to"),
        int(page_id) if has_valid_id else None,
        fields.get("warc-target-uri"),
        fields["warc-date"],
        len(entry.payload),
        hashlib.sha256(entry.payload).hexdigest(),
        entry.payload,
    )
    return "record", uri, entry.start, entry.end, None, *content


def _read_files(batches: Batches) -> Batches:
    def iter_entry_rows() -> Iterator[tuple]:
        for (uri,) in iter_rows(batches):
            with open_file(uri) as file:
                yield from (
                    _entry_to_row(uri, entry)
                    for entry in recover_records(ArchiveReader(file))
                )

    return rows_to_batches(
        iter_entry_rows(), ENTRY_SCHEMA, size=lambda row: len(row[-1] or b"")
    )


class RecoveryResult(NamedTuple):
    """The intact ``records`` and the ``gaps``, which list the archive, start, end and reason of each skipped byte range."""

    records: DataFrame
    gaps: DataFrame


def read_archives(spark: SparkSession, path: str, output: str) -> RecoveryResult:
    """Load all ``.warc`` and ``.warc.gz`` files under ``path`` into a new Parquet table at ``output``.

    A record is accepted only if its gzip member, header, length and digest are valid. After corrupt data, reading
    resumes at the next valid member or version line, and the skipped range is logged in the ``kind=gap`` partition.
    In a corrupt member with multiple records, those before the corruption are kept if their block digests match.
    Each file is streamed by one task. Payloads are returned as archived, without the HTTP headers. If there are no
    files, the result is empty.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    entries = map_batches(
        listing.select("_metadata.file_path"), _read_files, ENTRY_SCHEMA
    )
    entries.write.partitionBy("kind").parquet(output, compression="zstd")
    stored_entries = spark.read.schema(entries.schema).parquet(output)
    return RecoveryResult(
        stored_entries.filter(F.col("kind") == "record").select(
            *LOCATION_FIELDS, *CONTENT_FIELDS
        ),
        stored_entries.filter(F.col("kind") == "gap").select(
            *LOCATION_FIELDS, "reason"
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and SHA-256 of its full payload and the page it ``refers_to``.

    All three are null for a revisit whose referenced response is missing.
    """
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisits = revisits.select(
        "page_id", "record_type", "url", F.col("refers_to_record").alias("record_id")
    )
    targets = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    referenced = materialize(
        targets.join(revisits.select("record_id").distinct(), "record_id").distinct(),
        "revisited",
    )
    resolved = join_lookup(
        revisits, referenced, ["record_id"], spread_by="page_id", how="left"
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return (
        responses.withColumn("refers_to", F.lit(None).cast("long"))
        .select(*columns)
        .union(resolved.select(*columns))
    )
