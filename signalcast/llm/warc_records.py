"""Serialize WARC records (ISO 28500) and recover intact records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START_PATTERN = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN.pattern
)
BLANK_LINE = b"\r\n\r\n"
HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

WINDOW_BYTES = 2**20
STEP_BYTES = 2**13
CHUNK_BYTES = 8 * 2**20
MAX_HEADER_BYTES = 2**20
# Maximum size of a single value in a Spark row.
MAX_BLOCK_BYTES = 2**31 - 1
TRUNCATED_MEMBER_REASON = "unfinished gzip member"


class Record(NamedTuple):
    """An intact record in the byte range ``[start, end)``. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range ``[start, end)`` with no valid record. ``reason`` is the first validation failure in the range."""

    start: int
    end: int
    reason: str


class CorruptDataError(Exception):
    """Raised when a gzip member or record fails validation."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting fields set to ``None``."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


class ArchiveReader:
    """A random-access reader with a single buffer, so memory use is independent of file size."""

    def __init__(self, file: pa.NativeFile | GzipMember) -> None:
        self._file, self.size = file, file.size()
        self._start, self._window = 0, b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._window):
            read_size = min(max(n_bytes, WINDOW_BYTES), self.size - offset)
            self._start, self._window = offset, self._file.read_at(read_size, offset)
        return self._window[offset - self._start : end - self._start]

    def find(self, pattern: re.Pattern[bytes], offset: int, end: int) -> int:
        """Return the offset of the next match (at most 16 bytes long), or ``end`` if there is none before it."""
        for start in range(offset, end, STEP_BYTES):
            if match := pattern.search(self.read(start, STEP_BYTES + 16)):
                return min(start + match.start(), end)
        return end


class GzipMember:
    """A file-like view of the gzip member at ``[start, end)`` that keeps one decompressed chunk in memory.

    The constructor decompresses the member once to validate it and save a resume point for each chunk. If validation
    fails, ``damage`` holds the reason and the content is truncated at that point.
    """

    def __init__(self, archive: ArchiveReader, start: int) -> None:
        self._archive = archive
        self._chunk_starts = [0]
        self._resumptions = []
        self.start = start
        self.end = start
        self.damage = None
        decompressor = zlib.decompressobj(GZIP_WBITS)
        while not (decompressor.eof or self.damage):
            self._resumptions.append((decompressor.copy(), self.end))
            self.end, self.damage = self._inflate(
                len(self._resumptions) - 1, decompressor, self.end
            )
            self._chunk_starts.append(self._chunk_starts[-1] + len(self._chunk))

    def _inflate(
        self, chunk_index: int, decompressor, offset: int
    ) -> tuple[int, str | None]:
        """Decompress a chunk and return its end offset in the archive and the failure reason, if any."""
        self._number, self._chunk = chunk_index, bytearray()
        while not decompressor.eof and len(self._chunk) < CHUNK_BYTES:
            if not (data := self._archive.read(offset, STEP_BYTES)):
                return offset, TRUNCATED_MEMBER_REASON
            try:
                self._chunk += decompressor.decompress(data)
            except zlib.error:
                return offset, "broken gzip member"
            offset += len(data) - len(decompressor.unused_data)
        return offset, None

    def size(self) -> int:
        return self._chunk_starts[-1]

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        parts = []
        end = min(offset + n_bytes, self.size())
        while offset < end:
            chunk_index = bisect_right(self._chunk_starts, offset) - 1
            if chunk_index != self._number:
                decompressor, resume_offset = self._resumptions[chunk_index]
                self._inflate(chunk_index, decompressor.copy(), resume_offset)
            parts.append(
                self._chunk[
                    offset
                    - self._chunk_starts[chunk_index] : end
                    - self._chunk_starts[chunk_index]
                ]
            )
            offset += len(parts[-1])
        return b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        if not (match := HEADER_FIELD_PATTERN.fullmatch(line)):
            raise CorruptDataError("malformed header")
        name = match[1].lower()
        # A truncated header runs into the next record's header, which shows up as a duplicate required field.
        if name in fields and name in REQUIRED_FIELDS:
            raise CorruptDataError("repeated header field")
        fields[name] = match[2].strip(" \t")
    if not all(name in fields for name in REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptDataError("missing header field")
    return fields


def _check_digest(expected_digest: str | None, data: bytes) -> None:
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptDataError("wrong digest")


def _parse_record(archive: ArchiveReader, start: int) -> Record:
    if not VERSION_LINE_PATTERN.match(archive.read(start, 16)):
        raise CorruptDataError("no version line")
    limit = min(start + MAX_HEADER_BYTES, archive.size)
    header_end = archive.find(re.compile(BLANK_LINE), start, limit)
    if header_end == limit:
        raise CorruptDataError("unfinished header")
    fields = _fields(archive.read(start, header_end - start))
    block_start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    if archive.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptDataError("wrong length")
    if length > MAX_BLOCK_BYTES:
        raise CorruptDataError("oversized record")
    block = archive.read(block_start, length)
    _check_digest(fields.get("warc-block-digest"), block)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if (
        "warc-block-digest" not in fields
        and "warc-truncated" not in fields
        and fields["warc-type"] != "revisit"
    ):
        _check_digest(fields.get("warc-payload-digest"), payload)
    return Record(start, block_start + length + len(BLANK_LINE), fields, payload)


def _has_block_digest(entry: Record | Gap) -> bool:
    return (
        isinstance(entry, Record)
        and entry.fields.get("warc-block-digest", "").lower().partition(":")[0]
        in DIGEST_ALGORITHMS
    )


def _read_member_entries(member: GzipMember) -> Iterator[Record | Gap]:
    """Return the records and gaps in a gzip member, each with the member's byte range as its location."""
    entries = (
        recover_records(ArchiveReader(member), inflate=False)
        if member.size()
        else [Gap(0, 0, "empty gzip member")]
    )
    return (entry._replace(start=member.start, end=member.end) for entry in entries)


def _recover_corrupt_member(member: GzipMember) -> Iterator[Record]:
    """Yield the leading digest-verified records of a corrupt member, each located at the member's start offset.

    If the member is not truncated and no record fails validation, the corruption could be in any header, so all
    records are discarded.
    """
    if member.damage == TRUNCATED_MEMBER_REASON or any(
        isinstance(entry, Gap) for entry in _read_member_entries(member)
    ):
        yield from (
            record._replace(end=member.start)
            for record in takewhile(_has_block_digest, _read_member_entries(member))
        )


def _scan_entries(archive: ArchiveReader, inflate: bool) -> Iterator[Record | Gap]:
    """Parse each candidate record. On failure its length is unreliable, so yield a gap up to the next candidate."""
    offset = 0
    while offset < archive.size:
        try:
            if inflate and archive.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC:
                parsed = GzipMember(archive, offset)
                if parsed.damage:
                    yield from _recover_corrupt_member(parsed)
                    raise CorruptDataError(parsed.damage)
                yield from _read_member_entries(parsed)
            else:
                yield (parsed := _parse_record(archive, offset))
        except CorruptDataError as error:
            yield (
                parsed := Gap(
                    offset,
                    archive.find(RECORD_START_PATTERN, offset + 1, archive.size),
                    str(error),
                )
            )
        offset = parsed.end


def recover_records(
    archive: ArchiveReader, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield an archive's records and the gaps between them, which together cover every byte.

    The archive may be uncompressed, gzipped per record or gzipped as a whole. Only one record is in memory at a time.
    """
    pending_gap = None
    for entry in _scan_entries(archive, inflate):
        if isinstance(entry, Gap):
            pending_gap = (pending_gap or entry)._replace(end=entry.end)
            continue
        if pending_gap:
            yield pending_gap
        yield entry
        pending_gap = None
    if pending_gap:
        yield pending_gap
