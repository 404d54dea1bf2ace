"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return rows of ``docs`` with their columns
unchanged, regardless of column names, and empty input produces empty output. Null texts are treated as empty, and
texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from signalcast import build_session
from signalcast.llm import exact_dedup, mixing, near_dedup, packing
from signalcast.llm.frames import materialize
from signalcast.llm.queries import load_texts, train_classifier
from signalcast.llm.tokenizing import Vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Only the text is scored, so duplicate rows are kept or dropped together."""
    return train_classifier(spark, docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null ids sort last."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and deduplicate repeated rows. Keep rows with no id or words."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, null source last. Each row appears zero to three times."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk a position in a 2,048-token sequence."""
    return packing.pack_documents(docs, Vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
