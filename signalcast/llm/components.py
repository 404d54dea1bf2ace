"""Connected components using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalcast.llm.batches import Batches, iter_rows, rows_to_batches, map_batches
from signalcast.llm.frames import join_lookup, materialize

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})
MAX_NODES_IN_MEMORY = 500_000


class DisjointSets:
    """Union-find in which the root of a set is its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def find(self, node: int) -> int:
        root = node
        while root in self._parents:
            root = self._parents[root]
        while node != root:
            self._parents[node], node = root, self._parents[node]
        return root

    def unite(self, left: int, right: int) -> None:
        root, child = sorted((self.find(left), self.find(right)))
        if root != child:
            self._parents[child] = root

    def links(self) -> list[tuple[int, int]]:
        """Return a (node, root) edge for every non-root node."""
        return [(node, self.find(node)) for node in self._parents]


def _contract_edges(batches: Batches) -> Batches:
    """Contract a partition's edges into star graphs with the same connectivity."""
    sets = DisjointSets()
    for node, parent in iter_rows(batches):
        sets.unite(node, parent)
        if len(sets) >= MAX_NODES_IN_MEMORY:
            yield from rows_to_batches(sets.links(), EDGE_SCHEMA)
            # Carry this node's root across the flush so its later edges stay connected to its earlier ones.
            root, sets = sets.find(node), DisjointSets()
            sets.unite(node, root)
    yield from rows_to_batches(sets.links(), EDGE_SCHEMA)


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = forest.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("n_roles")
    )
    return role_counts.filter(F.col("n_roles") > 1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` to the smallest node in its component, as ``parent``.

    ``edges`` has ``node`` and ``parent`` columns. The smallest node of a component has no output row. Edges are
    contracted before the first shuffle, so a high-degree node emits few rows per task, and no component is ever
    collected in one place.
    """
    edges = edges.select("node", "parent")
    while True:
        forest = materialize(
            map_batches(edges, _contract_edges, EDGE_SCHEMA).distinct(), "forest"
        )
        if _is_star_forest(forest):
            return forest
        lookup = materialize(
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent"),
            "grandparents",
        )
        with_grandparents = join_lookup(
            forest, lookup, ["parent"], spread_by="node", how="left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        edges = edges.repartition("node").sortWithinPartitions("node")
