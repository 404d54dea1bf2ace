"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find clustering.

Any two texts that share an LSH bucket are compared directly, ruled out by a similarity bound, or connected
transitively. This is done without enumerating all pairs in a bucket:

1. Collapse texts with identical shingle sets to one representative, the smallest id.
2. Compare each bucket member with the bucket's anchor, its smallest id. This resolves most buckets.
3. Where the remaining members still span several components, prune those that share too few shingles with the other
   candidates. Then compare members outside the largest component with all others, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.batches import (
    Batches,
    iter_rows,
    rows_to_batches,
    map_batches,
    sizes_to_offsets,
    split_batches,
    unpack,
)
from signalcast.llm.components import EDGE_SCHEMA, connected_components
from signalcast.llm.frames import (
    filter_by_id,
    select_id_and_text,
    apply_dedup_flags,
    join_lookup,
    materialize,
)
from signalcast.llm.superminhash import (
    compute_band_keys,
    shingle_sets,
    compute_signatures,
)

SLICE_BYTES = 2**19
MAX_BAND_ROWS = 8
# Each block of a tile holds about BLOCK_TEXTS texts, or fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 2**19
TILE_KEYS = ["group", "low_block", "high_block"]

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)
SHINGLE_SET_SCHEMA = pa.schema({"doc_id": pa.int64(), "shingles": pa.binary()})
SHINGLE_DOC_SCHEMA = pa.schema({"shingle": pa.int64(), "doc_id": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts match if their ``shingle_words``-word shingles have Jaccard similarity >= ``percent``.

    The rows per band are maximized while keeping the probability that a pair exactly at the threshold collides in
    none of the ``n_bands`` within ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or not self.band_rows:
            raise ValueError(
                "a similarity needs words in a shingle, a percentage, and enough bands for its miss rate"
            )

    @property
    def band_rows(self) -> int:
        miss_rates = (
            (1 - (self.percent / 100) ** rows) ** self.n_bands
            for rows in range(1, MAX_BAND_ROWS + 1)
        )
        return sum(rate <= self.miss_rate for rate in miss_rates)


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        keys = compute_band_keys(
            compute_signatures(doc_shingles, similarity.n_bands * similarity.band_rows),
            similarity.n_bands,
        )
        buckets = pa.ListArray.from_arrays(
            sizes_to_offsets((sizes > 0) * similarity.n_bands), keys[sizes > 0].ravel()
        )
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles]
        yield pa.record_batch(
            [batch["doc_id"], sizes, fingerprints, buckets], schema=SKETCH_SCHEMA
        )


def _compute_shingle_sets(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            [batch["doc_id"], [shingles.tobytes() for shingles in doc_shingles]],
            schema=SHINGLE_SET_SCHEMA,
        )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in split_batches(batches, "shingles", SLICE_BYTES):
        shingles, offsets = unpack(batch["shingles"], np.int64)
        yield pa.record_batch(
            [shingles, np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))],
            schema=SHINGLE_DOC_SCHEMA,
        )


def _find_tile_edges(
    members: Sequence[tuple], percent: int
) -> Iterator[tuple[int, int]]:
    """Compare each probe with all members of a tile, yielding one edge whenever two components merge."""
    *_, labels, is_probe, packed_sets = zip(*members)
    labels = np.array(labels)
    sizes = np.array([len(packed) // 8 for packed in packed_sets])
    offsets = sizes_to_offsets(sizes)
    encoded = pc.dictionary_encode(
        pa.array(np.frombuffer(b"".join(packed_sets), np.int64))
    )
    shingles = encoded.indices.to_numpy().astype(np.intp)
    in_probe = np.zeros(len(encoded.dictionary), bool)
    for probe in np.flatnonzero(is_probe):
        if (labels == labels[probe]).all():
            return
        in_probe[:] = False
        in_probe[shingles[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.add.reduceat(in_probe.take(shingles), offsets[:-1], dtype=np.int64)
        root, *merged_labels = sorted(
            set(
                labels[
                    100 * overlap >= percent * (sizes + sizes[probe] - overlap)
                ].tolist()
            )
        )
        for label in merged_labels:
            labels[labels == label] = root
            yield label, root


def _verify_tiles(percent: int, batches: Batches) -> Batches:
    tiles = groupby(
        iter_rows(split_batches(batches, "shingles", SLICE_BYTES)),
        key=lambda row: row[: len(TILE_KEYS)],
    )
    return rows_to_batches(
        (
            edge
            for _, members in tiles
            for edge in _find_tile_edges(list(members), percent)
        ),
        EDGE_SCHEMA,
    )


def _find_verified_edges(
    members: DataFrame, doc_shingles: DataFrame, percent: int
) -> DataFrame:
    """Find edges between components by comparing each ``probe`` with all other members of its ``group``.

    Each group's probes and non-probes are split into blocks. A tile pairs a probe block with any other block.
    """
    is_probe = F.col("probe")
    cost = F.greatest(F.col("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))

    def count_blocks(condition: Column) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(condition, cost)) / BLOCK_SHINGLES), F.lit(1)
        )

    layouts = members.groupBy("group").agg(
        count_blocks(is_probe).alias("n_probing"),
        count_blocks(~is_probe).alias("n_other"),
    )
    large_groups = materialize(
        layouts.filter(F.col("n_probing") + F.col("n_other") > 2), "crowded-groups"
    )
    with_layout = join_lookup(
        members, large_groups, ["group"], spread_by="doc_id", how="left"
    )
    n_probing = F.coalesce("n_probing", F.lit(1))
    n_other = F.coalesce("n_other", F.lit(1))
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_probe, F.pmod(doc_hash, n_probing)).otherwise(
        n_probing + F.pmod(doc_hash, n_other)
    )
    partner_blocks = F.array_remove(
        F.sequence(F.lit(0), n_probing + F.when(is_probe, n_other).otherwise(0) - 1),
        block,
    )

    paired = with_layout.join(doc_shingles, "doc_id").withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiled = paired.withColumns(
        {
            "low_block": F.least(block, "partner"),
            "high_block": F.greatest(block, "partner"),
        }
    )
    tiles = (
        tiled.select(*TILE_KEYS, "component", "probe", "shingles")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )
    # Materialize so that verification and the downstream union-find don't each occupy a Python worker in the same task.
    return materialize(
        map_batches(tiles, partial(_verify_tiles, percent), EDGE_SCHEMA), "links"
    )


def _min_id_per_duplicate_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return a materialized table of the smallest id for each ``key`` shared by multiple ids."""
    id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("largest")
    )
    return materialize(
        id_bounds.filter(F.col(name) < F.col("largest")).drop("largest"),
        f"shared-{key}s",
    )


def _with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    labelled = join_lookup(
        rows, components.toDF(node, "component"), [node], spread_by="doc_id", how="left"
    )
    return labelled.withColumn("component", F.coalesce("component", node))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the largest component (``main``) and ``smallest`` set size."""
    members = members.select("bucket", "doc_id", "n_shingles", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("n_components"),
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.min("smallest").alias("smallest"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter(F.col("n_components") > 1).drop("n_components"),
        "mixed-buckets",
    )
    return materialize(
        join_lookup(members, unresolved_buckets, ["bucket"], spread_by="doc_id"),
        "mixed-members",
    )


def _prune_candidates(
    members: DataFrame, doc_shingles: DataFrame, percent: int
) -> DataFrame:
    """Drop members whose Jaccard upper bound, based on shingles shared with any other candidate, is below ``percent``."""
    doc_shingles = filter_by_id(
        doc_shingles,
        materialize(members.select("doc_id").distinct(), "unsettled-ids"),
        "semi",
    )
    by_shingle = map_batches(
        doc_shingles, _explode_shingles, SHINGLE_DOC_SCHEMA
    ).groupBy("shingle")
    id_bounds = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    unshared = id_bounds.filter(F.col("doc_id") == F.col("last_id")).select(
        "doc_id", F.lit(-1).alias("n")
    )
    totals = doc_shingles.select(
        "doc_id", (F.octet_length("shingles") / 8).cast("long").alias("n")
    )
    shared_counts = materialize(
        totals.union(unshared).groupBy("doc_id").agg(F.sum("n").alias("n_shared")),
        "shared-shingles",
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest") - F.col("n_shared"), F.lit(0)
    )
    with_counts = join_lookup(members, shared_counts, ["doc_id"], spread_by="doc_id")
    return with_counts.filter(100 * F.col("n_shared") >= percent * min_union_size)


def _cluster_documents(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    entries = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    anchors = _min_id_per_duplicate_key(entries, "bucket", "anchor")
    members = materialize(
        join_lookup(entries, anchors, ["bucket"], spread_by="doc_id").distinct(),
        "bucket-members",
    )
    is_anchor = F.col("doc_id") == F.col("anchor")
    anchor_groups = members.select(
        F.col("anchor").alias("group"), "doc_id", "n_shingles", is_anchor.alias("probe")
    )
    anchor_groups = materialize(anchor_groups.distinct(), "stars").withColumn(
        "component", F.col("doc_id")
    )

    candidates = filter_by_id(texts, anchor_groups, "semi").distinct()
    doc_shingles = materialize(
        map_batches(
            candidates, partial(_compute_shingle_sets, similarity), SHINGLE_SET_SCHEMA
        ),
        "shingle-sets",
    )
    components = connected_components(
        _find_verified_edges(anchor_groups, doc_shingles, similarity.percent)
    )

    unresolved = _filter_multi_component_buckets(
        _with_component(members.filter(~is_anchor), "doc_id", components)
    )
    if unresolved.isEmpty():
        return components
    unresolved = _filter_multi_component_buckets(
        _prune_candidates(unresolved, doc_shingles, similarity.percent)
    )
    groups = unresolved.withColumns(
        {"group": F.col("bucket"), "probe": F.col("component") != F.col("main")}
    )
    return connected_components(
        components.union(_find_verified_edges(groups, doc_shingles, similarity.percent))
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Full texts are compared after lowercasing A-Z, and the threshold is inclusive. A text shorter than the shingle
    size forms a single shingle. Null texts and texts with no words never match. Rows with the same id each produce
    an output row in the same component. Rows with a null id never match: they are kept with a null
    ``component_id``. Other columns are ignored, and empty input produces no rows.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, similarity), SKETCH_SCHEMA),
        "sketches",
    )
    duplicate_fingerprints = _min_id_per_duplicate_key(
        sketches.filter(F.col("n_shingles") > 0), "fingerprint", "representative"
    )
    labelled = join_lookup(
        sketches,
        duplicate_fingerprints,
        ["fingerprint"],
        spread_by="doc_id",
        how="left",
    )
    representative = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("representative", "doc_id")
    )
    labelled = labelled.withColumn("representative", representative)

    components = _cluster_documents(
        texts, labelled.filter(F.col("doc_id") == F.col("representative")), similarity
    )
    clustered = _with_component(labelled, "representative", components)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component"))
    return clustered.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all their columns, deduplicated on id and text."""
    return apply_dedup_flags(
        docs,
        find_near_duplicates(docs, similarity),
        lambda rows, _: rows.dropDuplicates(["doc_id", "text"]),
    )
