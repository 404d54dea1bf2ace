"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "bucket budget component content copy counts curve digest draw epochs head ids kept length listed_id "
    "matched_source n n_words payload position quality range salt score score_counts size threshold Weight"
).split()


def generate_random_text(
    seed: int, n_words: int, word_length_range: tuple[int, int] = (2, 8)
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeiouébcdfghlmnprst", k=rng.randint(*word_length_range)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document_row(1, None),
    make_document_row(2, ""),
    make_document_row(3, " \t\r\n\x0b\x0c"),
    make_document_row(4, "one"),
    make_document_row(
        5, "One word, 二つ \U0001f30a\x00 <|endoftext|> it's   \n\n  so ", None, None
    ),
    make_document_row(-6, generate_random_text(1, 40_000)),
    make_document_row(7, generate_random_text(2, 60), None),
    make_document_row(7, generate_random_text(2, 60), None),
    make_document_row(8, generate_random_text(2, 60).replace(" ", " \t"), "de", None),
    make_document_row(None, generate_random_text(3, 60)),
    make_document_row(None, None, None, None),
    make_document_row(2**63 - 1, generate_random_text(4, 60), "", ""),
]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CLASHING_NAMES, "with.dot"]}
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return reference token IDs from encoding the whole text in one call, followed by the end-of-text ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]
