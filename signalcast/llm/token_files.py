"""Read and write token ids as compact binary files, Huffman-encoded using corpus-wide token frequencies.

A folder contains ``part-NNNNNN.tok`` files, sorted by ``doc_id``, and ``manifest.json``. The manifest is written last
and stores the code lengths and per-file document and token counts. Each file is a sequence of little-endian segments:

    header       magic bytes ``TOK1``, document count (u32), body size in bytes (u64), body CRC-32 (u32)
    documents    doc_id (i64), token count (u32) and encoded size in bytes (u32) of each document
    checkpoints  bit offset of each block within its document (u32)
    codes        the encoded documents, most significant bit first
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    pack,
    split_batches,
    unpack,
)
from signalcast.llm.frames import materialize
from signalcast.llm.huffman import (
    EncodedDocuments,
    HuffmanCode,
    block_counts,
    compute_code_lengths,
)
from signalcast.llm.ranges import Ranges
from signalcast.llm.task_files import (
    create_folder,
    open_file,
    partition_file_name,
    publishing,
)
from signalcast.llm.tokenizing import Vocabulary, tokenize
from signalcast.storage import files

SEGMENT_MAGIC = b"TOK1"
HEADER_FORMAT = "<4sIQI"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("n_bytes", "<u4")])
NULL_DOC_ID = -(2**63)
ENCODE_BATCH_BYTES = 2**18
SEGMENT_BYTES = 2**19

TOKEN_COUNT_SCHEMA = pa.schema({"id": pa.int64(), "n": pa.int64()})
ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "checkpoints": pa.binary(),
        "data": pa.binary(),
    }
)
WRITE_STATS_SCHEMA = pa.schema(
    {"name": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}
)
DECODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def count_token_ids(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count occurrences of each token id. Each task's output and the result have at most one row per vocabulary id."""
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_partition(batches: Batches) -> Batches:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", 8 * ENCODE_BATCH_BYTES):
            partial_counts += np.bincount(
                unpack(batch["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            [np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]],
            schema=TOKEN_COUNT_SCHEMA,
        )

    totals = (
        map_batches(tokens.select("ids"), count_partition, TOKEN_COUNT_SCHEMA)
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode(lengths: np.ndarray, dtype: str, batches: Batches) -> Batches:
    codec = HuffmanCode(lengths)
    for batch in split_batches(batches, "ids", ENCODE_BATCH_BYTES):
        encoded = codec.encode(*unpack(batch["ids"], dtype))
        checkpoints = pack(
            encoded.checkpoints, sizes_to_offsets(block_counts(encoded.n_tokens))
        )
        data = pack(encoded.data, sizes_to_offsets(encoded.n_bytes))
        yield pa.record_batch(
            [batch["doc_id"], encoded.n_tokens, checkpoints, data],
            schema=ENCODED_SCHEMA,
        )


def _serialize_segment(batch: pa.RecordBatch) -> bytes:
    data, offsets = unpack(batch["data"], np.uint8)
    columns = [
        batch["doc_id"].fill_null(NULL_DOC_ID).to_numpy(),
        batch["n_tokens"].to_numpy(),
        np.diff(offsets),
    ]
    sections = [
        np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE),
        unpack(batch["checkpoints"], np.uint8)[0],
        data,
    ]
    body = b"".join(section.tobytes() for section in sections)
    return (
        struct.pack(
            HEADER_FORMAT, SEGMENT_MAGIC, len(batch), len(body), zlib.crc32(body)
        )
        + body
    )


def _write_file(folder_uri: str, batches: Batches) -> Batches:
    segments = split_batches(batches, "data", SEGMENT_BYTES)
    if (first_segment := next(segments, None)) is None:
        return
    file_name = partition_file_name(".tok")
    n_docs = 0
    n_tokens = 0
    with publishing(folder_uri, file_name) as stream:
        for batch in chain([first_segment], segments):
            stream.write(_serialize_segment(batch))
            n_docs, n_tokens = (
                n_docs + len(batch),
                n_tokens + batch["n_tokens"].sum().as_py(),
            )
    yield pa.record_batch(
        [[file_name], [n_docs], [n_tokens]], schema=WRITE_STATS_SCHEMA
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_bits: int = 20,
    n_files: int | None = None,
) -> None:
    """Tokenize ``docs`` and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    ``max_bits`` limits the code length and therefore the size of the decoding table. Documents are encoded before
    the single shuffle that sorts them. By default, one file is written per shuffle partition.

    Texts are never truncated; a null or empty text is stored as just the end-of-text token. Rows with a null
    ``doc_id`` sort first. The minimum int64 is the null sentinel, so that id is also read back as null. Duplicate
    rows are preserved, and ties on ``doc_id`` are broken by the encoded bytes. Other columns are ignored. Empty
    input produces a manifest with no files.
    """
    spark = docs.sparkSession
    folder_uri = create_folder(spark, folder)
    tokens = materialize(tokenize(docs, vocabulary), "token-ids")
    lengths = compute_code_lengths(count_token_ids(tokens, vocabulary), max_bits)
    encoded_docs = map_batches(
        tokens, partial(_encode, lengths, vocabulary.dtype), ENCODED_SCHEMA
    )
    sorted_docs = (
        Ranges.sample(tokens, ["doc_id"], n_files)
        .deal(encoded_docs, "range")
        .sortWithinPartitions("doc_id", "data")
    )
    write_stats = map_batches(
        sorted_docs, partial(_write_file, folder_uri), WRITE_STATS_SCHEMA
    ).collect()
    manifest = {
        "files": [entry.asDict() for entry in sorted(write_stats)],
        "code_lengths": lengths.tolist(),
    }
    files.publish_json(spark, f"{folder}/manifest.json", manifest)


def _read_segments(uri: str) -> Iterator[tuple[np.ndarray, EncodedDocuments]]:
    """Yield the document ids and encoded documents of each segment in a file."""
    header_bytes = struct.calcsize(HEADER_FORMAT)
    with open_file(uri) as stream:
        while header := stream.read(header_bytes):
            magic, n_docs, n_bytes, checksum = struct.unpack(
                HEADER_FORMAT, header.ljust(header_bytes)
            )
            body = stream.read(min(n_bytes, stream.size() - stream.tell()))
            if (
                magic != SEGMENT_MAGIC
                or len(body) != n_bytes
                or zlib.crc32(body) != checksum
            ):
                raise ValueError(f"{uri} is damaged before byte {stream.tell()}")
            documents = np.frombuffer(body, DOCUMENT_DTYPE, n_docs)
            doc_ids, n_tokens, sizes = (
                documents[name].astype(np.int64) for name in DOCUMENT_DTYPE.names
            )
            checkpoints = np.frombuffer(
                body, "<u4", block_counts(n_tokens).sum(), documents.nbytes
            )
            data = np.frombuffer(
                body, np.uint8, offset=documents.nbytes + checkpoints.nbytes
            )
            yield doc_ids, EncodedDocuments(n_tokens, sizes, checkpoints, data)


def _read_file(codec: HuffmanCode, uri: str, start: int, end: int) -> Batches:
    for doc_ids, encoded in _read_segments(uri):
        offsets = sizes_to_offsets(encoded.n_tokens)
        token_ids = pack(codec.decode(encoded).astype("<u4", copy=False), offsets)
        nullable_doc_ids = pa.array(doc_ids, mask=doc_ids == NULL_DOC_ID)
        yield pa.record_batch(
            [nullable_doc_ids, start + offsets[:-1], encoded.n_tokens, token_ids],
            schema=DECODED_SCHEMA,
        )
        start += offsets[-1]
    if start != end:
        raise ValueError(
            f"{uri} is damaged: it holds other than the number of ids in the manifest"
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each task decodes one file, a segment at a time, and fails
    if the file is corrupt or truncated.
    """
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    folder_uri = files.to_uri(spark, folder)
    file_names = [entry["name"] for entry in manifest["files"]]
    lengths = np.array(manifest["code_lengths"], np.uint8)
    offsets = list(
        accumulate((entry["n_tokens"] for entry in manifest["files"]), initial=0)
    )

    def read_partition(batches: Batches) -> Batches:
        codec = HuffmanCode(lengths)
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from _read_file(
                    codec,
                    f"{folder_uri}/{file_names[index]}",
                    offsets[index],
                    offsets[index + 1],
                )

    return map_batches(
        spark.range(0, len(file_names), 1, max(len(file_names), 1)),
        read_partition,
        DECODED_SCHEMA,
    )
