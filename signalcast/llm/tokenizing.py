"""Convert text to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from signalcast.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    pack,
    split_batches,
    unpack,
)
from signalcast.llm.frames import select_id_and_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 6 * 2**20
CACHE_BYTES = 48 * 2**20
WORDS_PER_CALL = 512
WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
TOKEN_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})

# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets in UTF-8 texts where a byte-level tokenizer starts a new word regardless of context.

    These are the text boundaries, the start of each whitespace run, and any ASCII non-letter after an ASCII
    letter. The span between two offsets can be tokenized independently.
    """
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)) | (
        (data[:-1] > 32) & is_space[1:]
    )
    after_multibyte = np.flatnonzero((data[1:-1] >= 128) & is_space[2:]) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.uint16) << 8 | data[after_multibyte - 1]
    )
    is_start[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class Vocabulary:
    """A tokenizer file, read where the job starts; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Ids are stored as ``dtype``: little-endian unsigned integers of two bytes if they fit, else of four.
    """

    def __init__(self, path: str | None = None, end_id: int = 0) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            self.definition = file.read()
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self.dtype = "<u2" if self.size <= 2**16 else "<u4"
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.splits_at_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer.get("add_prefix_space")
                or config.get("normalizer")
                or config["model"].get("dropout")
            )
        )


class Encoder:
    """Produces the same ids as ``tokenizers`` but caches them per word, since most words in a corpus are repeats."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._dtype = vocabulary.dtype
        self._end_id = vocabulary.end_id
        self._by_word = vocabulary.splits_at_words
        # Broadcast values persist in each Python worker, so the word cache is reused across tasks.
        state = SimpleNamespace(
            definition=vocabulary.definition,
            tokenizer=None,
            known=WORD_CACHE_SCHEMA.empty_table(),
        )
        self._worker = spark.sparkContext.broadcast(state)

    def _tokenizer(self) -> Tokenizer:
        state = self._worker.value
        if state.tokenizer is None:
            # Disable parallelism by default because each task has only one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.tokenizer = Tokenizer.from_str(state.definition)
            state.tokenizer.encode_special_tokens = True
            state.tokenizer.no_truncation()
            state.tokenizer.no_padding()
        return state.tokenizer

    def _library_ids(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], pa.binary())]
        for start in range(0, len(texts), WORDS_PER_CALL):
            chunk = texts.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            decoded = [text.decode(errors="replace") for text in chunk]
            encodings = self._tokenizer().encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), self._dtype
            )
            id_chunks.append(
                pack(ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64)))
            )
        return pa.concat_arrays(id_chunks)

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words via the cache, which uses Arrow columns to avoid per-word Python objects."""
        state = self._worker.value
        word_indices = (
            pc.index_in(state.known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(state.known) + np.arange(
            len(uncached_words)
        )
        new_entries = pa.table(
            [uncached_words, self._library_ids(uncached_words)],
            schema=WORD_CACHE_SCHEMA,
        )
        cache = pa.concat_tables([state.known, new_entries]).combine_chunks()
        # Evict the newest entries when the cache is full, since frequent words tend to be cached early.
        state.known = (
            cache
            if cache.nbytes <= CACHE_BYTES
            else state.known.slice(0, len(state.known) * 3 // 4)
        )
        return cache["ids"].take(cache_indices).combine_chunks()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end-of-text token after each text, and the per-text offsets."""
        data, offsets = unpack(texts, np.uint8)
        if self._by_word:
            word_starts = find_word_starts(data, offsets)
            words = pc.dictionary_encode(pack(data, word_starts))
            ids, word_offsets = unpack(
                self._remembered_ids(words.dictionary).take(words.indices), self._dtype
            )
            offsets = word_offsets[np.searchsorted(word_starts, offsets)]
        else:
            ids, offsets = unpack(self._library_ids(pack(data, offsets)), self._dtype)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_batches(self, batches: Batches) -> Batches:
        """Encode batches of ``doc_id`` and ``text`` into batches of ``doc_id`` and packed ``ids``."""
        for batch in split_batches(batches, "text", SLICE_BYTES):
            yield pa.record_batch(
                [batch["doc_id"], pack(*self.encode(batch["text"]))],
                schema=TOKEN_SCHEMA,
            )
            # Workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row: the packed token ids of the full text plus the end-of-text token.

    Null text is treated as empty. Special token strings within a text are tokenized as ordinary text.
    """
    return map_batches(
        select_id_and_text(docs),
        Encoder(docs.sparkSession, vocabulary).encode_batches,
        TOKEN_SCHEMA,
    )
