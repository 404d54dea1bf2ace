"""Mix sources to target weights with hash-based sampling, using only built-in functions and no document sort.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with documents whose
hash is below a threshold. Hashes depend only on id and seed, so sampling is deterministic and the mix for a smaller
budget is a subset of the mix for any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.llm.frames import join_lookup, materialize, unique_column_name
from signalcast.llm.ranges import with_row_index
from signalcast.llm.text import split_words

HASH_BITS = 60
BUCKET_BITS = 10
QUOTA_KEYS = ["source", "budget"]


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size`` (full-text word count, 0 for null text)."""
    return materialize(
        docs.select(
            "doc_id", "source", F.size(split_words("text")).cast("long").alias("size")
        ),
        "sizes",
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = materialize(
        sizes.select("source", F.isnull("source").alias("unnamed")).distinct(),
        "sources",
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("position") % len(cycle)).cast("int"),
    )
    return with_row_index(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` times the total size by weight, redistributing any excess until no source exceeds its cap."""
    cap = max_epochs * F.col("source_size").cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = size_per_weight * F.col("weight") >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumns(
                {
                    "budget": F.lit(budget),
                    "target": F.least(size_per_weight * F.col("weight"), cap),
                }
            )
        size_per_weight = next_size_per_weight


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Sum candidate sizes by hash bucket and find, per quota, the first bucket whose running total exceeds ``needed``."""
    histogram = candidates.groupBy(
        *QUOTA_KEYS, "needed", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_size = F.sum("held").over(
        Window.partitionBy(*QUOTA_KEYS).orderBy("bucket")
    ) - F.col("held")
    remaining = histogram.withColumn("needed", F.col("needed") - preceding_size)
    return remaining.filter((F.col("needed") >= 0) & (F.col("needed") < F.col("held")))


def _find_hash_thresholds(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Find, per quota, the hash threshold that brings the total sampled size closest to ``needed``.

    Each pass splits only the boundary bucket into 1,024 sub-buckets, until it contains a single document.
    """
    hashed = sizes.select("source", "size", _sampling_hash(seed).alias("draw"))
    candidates = join_lookup(
        hashed, quotas.select(*QUOTA_KEYS, "needed"), ["source"], spread_by="draw"
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(
            _find_boundary_buckets(candidates, shift), "boundary-buckets"
        )
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
        bucketed = candidates.select(
            *QUOTA_KEYS, "size", "draw", F.shiftright("draw", shift).alias("bucket")
        )
        boundary_docs = join_lookup(
            bucketed,
            boundaries.select(*QUOTA_KEYS, "bucket", "needed"),
            [*QUOTA_KEYS, "bucket"],
            spread_by="draw",
        )
        candidates = materialize(boundary_docs, "boundary-documents")
    include_boundary = (2 * F.col("needed") > F.col("held")).cast("long")
    return boundaries.select(
        *QUOTA_KEYS, (F.col("lowest") + include_boundary).alias("threshold")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``quotas`` holds ``source_size``, ``target``, full ``epochs`` and ``threshold`` per source and budget."""

    quotas: DataFrame
    budgets: Sequence[float]
    seed: int

    def _of(self, budget: float | None) -> DataFrame:
        if budget is not None and budget not in self.budgets:
            raise ValueError(
                f"this mix was planned for the budgets {list(self.budgets)}, not for {budget}"
            )
        return self.quotas.filter(
            F.col("budget") == (max(self.budgets) if budget is None else budget)
        )

    def _copies(self, epochs_col: str, threshold_col: str) -> Column:
        return F.col(epochs_col) + (
            _sampling_hash(self.seed) < F.col(threshold_col)
        ).cast("int")

    def report(self, sizes: DataFrame, budget: float | None = None) -> DataFrame:
        """Report the source size and target, sampled word count (``taken``) and ``copies`` for each row of ``sizes``."""
        joined = join_lookup(
            sizes.select("doc_id", "source", "size"),
            self._of(budget),
            ["source"],
            spread_by="doc_id",
        )
        copies = self._copies("epochs", "threshold")
        sampled_words = (copies * F.col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return each row of ``docs``, unchanged, once per sampled copy. Defaults to the largest budget."""
        epochs_col, threshold_col, copy_col = (
            unique_column_name(docs, name) for name in ("epochs", "threshold", "copy")
        )
        quotas = self._of(budget).select(
            "source",
            F.col("epochs").alias(epochs_col),
            F.col("threshold").alias(threshold_col),
        )
        joined = join_lookup(docs, quotas, ["source"], spread_by="doc_id")
        repeated = joined.withColumn(
            copy_col,
            F.explode(
                F.array_repeat(F.lit(0), self._copies(epochs_col, threshold_col))
            ),
        )
        return repeated.drop(epochs_col, threshold_col, copy_col)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix from the output of ``compute_document_sizes`` for each budget, given as a fraction of the total size.

    ``weights`` has one ``weight`` per ``source``; sources without a weight are excluded. Each source is sampled at
    most ``max_epochs`` times. Texts are never truncated, so each source ends within half a document of its target.

    A null source is treated as a regular source, and a source with no words gets no allocation. Rows of a source
    with the same id, or with null ids, have the same hash: all count toward the target and are included or excluded
    together. Other columns are ignored, and empty input produces an empty mix.
    """
    budgets = sorted({float(budget) for budget in budgets})
    if not budgets or budgets[0] < 0 or max_epochs <= 0:
        raise ValueError(
            "a mix needs budgets that are not negative, and a positive max_epochs"
        )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    ).groupBy("source")
    sources = weighted.agg(
        F.max("source_size").alias("source_size"),
        F.max("weight").cast("double").alias("weight"),
    )
    sources = materialize(
        sources.dropna(subset="source_size").fillna({"weight": 0.0}), "source-sizes"
    )

    targets = reduce(
        DataFrame.unionByName,
        (_allocate_targets(sources, budget, max_epochs) for budget in budgets),
    )
    epoch_size = F.greatest("source_size", F.lit(1))
    remainder = F.col("target") % epoch_size
    quotas = targets.withColumns(
        {
            "needed": remainder,
            "epochs": F.round((F.col("target") - remainder) / epoch_size).cast("int"),
        }
    )
    planned = join_lookup(
        quotas,
        _find_hash_thresholds(sizes, quotas, seed),
        QUOTA_KEYS,
        spread_by="source",
        how="left",
    )
    return MixPlan(
        materialize(planned.drop("needed").fillna({"threshold": 0}), "quotas"),
        budgets,
        seed,
    )
