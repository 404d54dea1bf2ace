from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from signalcast.llm import huffman, queries, token_files, tokenizing
from signalcast.llm.batches import sizes_to_offsets
from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    library_ids,
    with_conflicting_columns,
)


def encode_texts(spark, vocabulary, texts: list[str | None]) -> list[list[int]]:
    encoder = tokenizing.Encoder(spark, vocabulary)
    encoded_batches = (
        encoder.encode(pa.array(texts, pa.string()).slice(start, 500))
        for start in range(0, len(texts), 500)
    )
    return [
        token_ids[start:end].tolist()
        for token_ids, offsets in encoded_batches
        for start, end in pairwise(offsets)
    ]


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100_000)
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace_chars,
        *" " * 12,
        *"asZ09.!'_-@[`{\x00\x7féßèà二́​᠎\U0001f30a",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)),
    ]
    assert encode_texts(spark, vocabulary, texts) == list(map(library_ids, texts))
    assert encode_texts(spark, vocabulary, [None, ""]) == [[0], [0]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    word_bpe_vocabulary = tokenizing.Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["It's  TWO words.", None]
    assert not word_bpe_vocabulary.splits_at_words
    assert encode_texts(spark, word_bpe_vocabulary, texts) == [
        library_ids(text, "word_bpe_49k.json") for text in texts
    ]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [1, 100, 3, 3, 40, 7], [2, 9]]
)
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = huffman.compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_total_bits = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert lengths[1:] @ counts == min_total_bits


def test_codes_are_canonical():
    encoded = huffman.HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3, 3]), np.array([0, 4, 5])
    )
    assert encoded.data.tolist() == [
        0b0_10_110_11,
        0b1_0000000,
        0b111_00000,
    ] and encoded.n_bytes.tolist() == [2, 1]


@pytest.mark.parametrize("max_bits", [6, 24])
def test_decodes_full_documents_and_individual_blocks(max_bits):
    code = huffman.HuffmanCode(
        huffman.compute_code_lengths(2 ** np.arange(40), max_bits)
    )
    offsets = sizes_to_offsets(np.array([1000, 1, 255, 256, 257, 1, 512]))
    token_ids = np.random.default_rng(0).integers(0, 40, offsets[-1])
    encoded = code.encode(token_ids, offsets)
    np.testing.assert_array_equal(code.decode(encoded), token_ids)
    np.testing.assert_array_equal(
        code.decode_blocks(encoded.data, encoded.checkpoints[2:3], np.array([256])),
        token_ids[512:768],
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:2], []],
    ids=["odd", "one symbol", "empty"],
)
def test_edge_case_documents_round_trip_in_order(spark, vocabulary, tmp_path, rows):
    output_dir = str(tmp_path / "token files é")
    token_files.write_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)),
        output_dir,
        vocabulary,
        n_files=3,
    )
    stored_rows = collect_sorted(
        token_files.read_tokens(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    assert [row[1:2] for row in stored_rows] == collect_sorted(
        create_documents_df(spark, rows), "doc_id"
    )
    assert [row[0] for row in stored_rows] == list(
        accumulate((row[2] for row in stored_rows), initial=0)
    )[:-1]
    expected = {
        (row[0], np.array(library_ids(row[1]), "<u4").tobytes()) for row in rows
    }
    assert {
        (doc_id, token_bytes) for _, doc_id, _, token_bytes in stored_rows
    } == expected


def test_detects_corruption_and_rejects_non_empty_output_directory(
    spark, vocabulary, tmp_path
):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS[6:])
    token_files.write_tokens(docs_df, str(tmp_path), vocabulary, n_files=1)
    with pytest.raises(FileExistsError):
        token_files.write_tokens(docs_df, str(tmp_path), vocabulary)
    (token_path,) = tmp_path.glob("*.tok")
    original_bytes = token_path.read_bytes()
    # Simulate corruption with zeroed trailing bytes, a truncated file and an empty file.
    for corrupted_bytes in (original_bytes[:-9] + bytes(9), original_bytes[:7], b""):
        token_path.write_bytes(corrupted_bytes)
        with pytest.raises(PythonException, match="is damaged"):
            token_files.read_tokens(spark, str(tmp_path)).collect()


def test_sample_data_round_trips(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in collect_sorted(
        queries.load(spark, small_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted(queries.huffman_token_files(spark, small_dir)) == expected
