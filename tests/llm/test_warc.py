"""All pages and data corruption in these tests are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc
from collections import Counter
from itertools import accumulate, pairwise

import duckdb
import pyarrow as pa
import pytest

from signalcast.llm import queries, warc, warc_records
from signalcast.llm.warc_records import ArchiveReader, Gap, Record, serialize_record
from tests.building import create_df, collect_sorted
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)

EDGE_CASE_PAGES = [
    (9, "https://example.org/a", "é" * 50),
    (3, "https://example.org/b c\r\nWARC-Type: revisit", "é" * 50),
    (3, "https://example.org/b c\r\nWARC-Type: revisit", "é" * 50),
    (None, "https://example.org/ü", "é" * 50),
    (4, None, "x" * 99),
    (5, "", "x" * 99),
    (6, "https://example.org/none", None),
    (7, "https://example.org/empty", ""),
    (
        -8,
        "https://example.org/long",
        "\r\n\r\nWARC/1.1\r\n" + generate_random_text(1, 300_000),
    ),
]


def record(record_id: int, block: bytes) -> bytes:
    return serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2020-01-01T00:00:00Z",
        },
        block,
    )


def salvaged(data: bytes) -> list[Record | Gap]:
    return list(warc_records.recover_records(ArchiveReader(pa.BufferReader(data))))


def run_reference_query(pages_df) -> pa.Table:
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    return pa.table(connection.sql(queries.ARCHIVED_PAGES_SQL))


@pytest.mark.parametrize("wrap", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_recovers_all_records_outside_corrupted_range(wrap, monkeypatch):
    monkeypatch.setattr(warc_records, "WINDOW_BYTES", 200)
    monkeypatch.setattr(warc_records, "STEP_BYTES", 37)
    blocks = [
        generate_random_text(seed, 40).encode() + b"\r\n\r\nWARC/1.0\r\n\x1f\x8b\x08"
        for seed in range(6)
    ]
    members = [wrap(record(*entry)) for entry in enumerate(blocks)]
    original_bytes = b"".join(members)
    spans = list(pairwise(accumulate(map(len, members), initial=0)))
    rng = random.Random(0)
    for _ in range(400):
        start = rng.randrange(len(original_bytes))
        end = start + rng.choice([0, 1, 20, 400, len(original_bytes)])
        corrupted_bytes = (
            original_bytes[:start]
            + rng.randbytes(rng.choice([0, 1, 50]))
            + original_bytes[end:]
        )
        entries = salvaged(corrupted_bytes)
        payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
        intact_blocks = {
            block
            for block, (span_start, span_end) in zip(blocks, spans)
            if span_end <= start or span_start >= end
        }
        assert intact_blocks <= set(payloads) and payloads == [
            block for block in blocks if block in payloads
        ]
        assert [0, *(entry.end for entry in entries)] == [
            *(entry.start for entry in entries),
            len(corrupted_bytes),
        ]


def test_gap_reports_failure_reason():
    valid_record = record(1, b"some text")
    corrupted_by_reason = {
        "no version line": b"noise",
        "wrong digest": valid_record.replace(b"some", b"sane"),
        "wrong length": valid_record.replace(b"Length: 9", b"Length: 999999999999"),
        "missing header field": valid_record.replace(b"WARC-Date", b"WARC-Gate"),
        "broken gzip member": gzip.compress(valid_record)[:-8] + bytes(8),
    }
    for reason, corrupted_bytes in corrupted_by_reason.items():
        gap, recovered = salvaged(corrupted_bytes + valid_record)
        assert (
            gap == (0, len(corrupted_bytes), reason)
            and recovered.payload == b"some text"
        )


@pytest.mark.parametrize("damage", [None, "cut off", "overwritten"])
def test_recovers_records_before_corruption_in_multi_record_gzip_member(
    damage, monkeypatch
):
    for name, n_bytes in {
        "WINDOW_BYTES": 200,
        "STEP_BYTES": 37,
        "CHUNK_BYTES": 500,
    }.items():
        monkeypatch.setattr(warc_records, name, n_bytes)
    blocks = [generate_random_text(seed, 200).encode() for seed in range(40)]
    member = gzip.compress(
        b"".join(record(*entry) for entry in enumerate(blocks)), mtime=0
    )
    midpoint = len(member) // 2
    next_member = gzip.compress(record(40, b"later"), mtime=0)
    archives = {
        None: member,
        "cut off": member[:midpoint],
        "overwritten": member[:midpoint]
        + bytes(60)
        + member[midpoint + 60 :]
        + next_member,
    }
    entries = salvaged(archives[damage])
    if damage == "overwritten":
        assert entries.pop().payload == b"later"
    if damage:
        assert entries.pop()[:2] == (
            0,
            midpoint if damage == "cut off" else len(member),
        )
    assert [entry.payload for entry in entries] == blocks[: len(entries)]
    assert len(entries) in ((18, 19, 20) if damage else (40,))


def test_discards_corrupted_member_when_digests_are_missing_or_corruption_cannot_be_located():
    records = record(1, b"first") + record(2, b"second")
    without_digests = gzip.compress(records.replace(b"WARC-Block-Digest", b"Other"))[
        :-4
    ]
    assert salvaged(without_digests) == [
        (0, len(without_digests), "unfinished gzip member")
    ]
    changed_header = (
        gzip.compress(records.replace(b"2020-", b"2021-"))[:-8]
        + gzip.compress(records)[-8:]
    )
    assert salvaged(changed_header) == [(0, len(changed_header), "broken gzip member")]


def test_streams_large_gzip_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", 2**20)
    block = random.Random(0).randbytes(100_000)
    archive = ArchiveReader(
        pa.BufferReader(gzip.compress(record(1, block) * 400, compresslevel=0))
    )
    tracemalloc.start()
    n_intact = sum(
        entry.payload == block for entry in warc_records.recover_records(archive)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_intact == 400 and peak_bytes < archive.size / 4


def test_reads_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a\r\n b>\r\nWARC-Date: 2020\r\nContent-Length: 4\r\n"
    third_party_record = (
        header + b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nbody\r\n\r\n"
    )
    entries = salvaged(
        gzip.compress(third_party_record + record(2, third_party_record))
    )
    assert {entry.fields["warc-record-id"]: entry.payload for entry in entries} == {
        "<a b>": b"body",
        "2": third_party_record,
    }


@pytest.mark.parametrize(
    ("rows", "zipped"), [(EDGE_CASE_PAGES, True), (EDGE_CASE_PAGES, False), ([], True)]
)
def test_edge_case_pages_round_trip(spark, tmp_path, rows, zipped):
    pages_df = create_df(spark, PAGES_SCHEMA, rows)
    archive_dir = str(tmp_path / "web archive é")
    assert warc.write_archives(
        with_conflicting_columns(pages_df), archive_dir, gzip=zipped
    ) == len(rows)
    records_df, gaps_df = warc.read_archives(
        spark, archive_dir, str(tmp_path / "loaded")
    )
    assert collect_sorted(gaps_df) == []
    assert_same_rows(
        warc.resolve_revisits(records_df).drop("url"), run_reference_query(pages_df)
    )
    expected_payloads = Counter(
        (page_id, b"" if page_id == 9 else (html or "").encode())
        for page_id, _, html in rows
    )
    assert (
        Counter(collect_sorted(records_df, "page_id", "payload")) == expected_payloads
    )


def test_reports_gaps_and_retains_orphaned_revisit_records(
    spark, tmp_path, nothing_broadcast, setting
):
    setting("spark.sql.shuffle.partitions", "1")
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "https://example.org", generate_random_text(page_id % 3, 90))
            for page_id in range(4)
        ],
    )
    warc.write_archives(pages_df, str(tmp_path / "archives"))
    intact_df = warc.read_archives(
        spark, str(tmp_path / "archives"), str(tmp_path / "intact")
    ).records
    ((archive, start, end),) = collect_sorted(
        intact_df.filter("page_id = 0"), "archive", "start", "end"
    )
    (archive_path,) = (tmp_path / "archives").iterdir()
    archive_path.write_bytes(
        archive_path.read_bytes()[: end - 30]
        + bytes(30)
        + archive_path.read_bytes()[end:]
    )

    records_df, gaps_df = warc.read_archives(
        spark, str(tmp_path / "archives"), str(tmp_path / "damaged")
    )
    assert collect_sorted(gaps_df) == [(archive, start, end, "broken gzip member")]
    resolved_df = warc.resolve_revisits(records_df).selectExpr(
        "page_id", "record_type", "payload_digest IS NULL"
    )
    assert collect_sorted(resolved_df) == [
        (1, "response", False),
        (2, "response", False),
        (3, "revisit", True),
    ]


def test_sample_pages_round_trip_matches_reference_query(spark, medium_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, medium_dir),
        run_reference_query(queries.load(spark, medium_dir, "pages")),
    )
