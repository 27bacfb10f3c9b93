"""Connected components of links between documents, without gathering any component in one place.

Every partition first reduces its links to a forest with union-find. Then
alternating star steps (each node hands its larger, then its smaller neighbours
to the smallest one it knows) flatten the forests into one star per component.
Each step is a grouped minimum, which is combined before the shuffle, and a
join back, which Spark can split where one node has very many links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.llm.store import settled


class Forest:
    """Union-find over the links it is given; roots are the smallest nodes."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent, top = self._parent, node
        while (up := parent.get(top, top)) != top:
            top = up
        while node != top:
            parent[node], node = top, parent.get(node, top)
        return top

    def add(self, links: Iterable[tuple[int, int]]) -> None:
        for a, b in links:
            a, b = self.root(a), self.root(b)
            if a != b:
                self._parent[max(a, b)] = min(a, b)

    def stars(self, names: list[str]) -> pa.RecordBatch:
        """Every node that isn't a root, with its root."""
        nodes = list(self._parent)
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(self.root, nodes), pa.int64())], names)


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        forest.add(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    yield forest.stars(["u", "v"])


def _step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; edges point from u to a smaller v."""
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    low = large.groupBy("u").agg(F.min("v").alias("v"))
    others = large.join(low.select("u", F.col("v").alias("low")), "u").where("v > low").select("v", "low")
    return low.union(others).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all nodes but the smallest of each component.

    ``links`` has two integer columns; links with NULL and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u != v")
    edges = settled(edges.mapInArrow(_reduced, "u long, v long"), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        edges = settled(_step(edges), "components")
