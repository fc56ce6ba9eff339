"""Connected components by repeated contraction, as Spark joins.

In each round every vertex points to the vertex of lowest random rank among
itself and its neighbours, and each edge moves to the vertices its ends point
to. About half of the vertices that still have edges vanish per round,
whatever the shape of the graph, so a chain of a million vertices takes about
twenty rounds. The loop ends when no edge is left. The pointers are then
followed from the last round back to the first; edges and pointers shrink
together, so all rounds cost little more than the first.

Where a table holds many separate graphs, such as one a year, and none is large,
each is solved by one task instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.session import Scratch

#: Edges of a graph that one task may hold.
HELD = 1_000_000


def label_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest vertex of each vertex's component, for edges between vertices 0 to n - 1."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _solve_groups(ends: DataFrame, group: list[str]) -> DataFrame:
    """Components of each group's graph, every group in one task."""
    names = [*group, "id", "component", "component_size"]

    def solve(table: pa.Table) -> pa.Table:
        a, b = (table.column(c).to_numpy() for c in ("a", "b"))
        vertices, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = label_components(place[: len(a)], place[len(a) :], len(vertices))
        rows = pa.array(np.zeros(len(vertices), np.int64))
        kind = table.schema.field("a").type
        columns = [table.column(g).take(rows) for g in group]
        columns += [pa.array(vertices, kind), pa.array(vertices[root], kind), pa.array(np.bincount(root)[root])]
        return pa.table(columns, names=names)

    schema = ends.withColumns({"id": F.col("a"), "component": F.col("a"), "component_size": F.lit(0).cast("long")})
    return ends.groupBy(*group).applyInArrow(solve, schema.select(*names).schema)


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    group: Sequence[str] = (),
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component, per ``group``.

    ``edges`` has ``group`` columns plus ``src`` and ``dst``. Every endpoint
    is a vertex; a self-loop adds its vertex but no link, a row with a null
    end adds nothing. ``vertices`` (``group`` plus ``id``) adds vertices
    without edges. Returns ``group``, ``id``, ``component`` and
    ``component_size``.
    """
    group = list(group)
    with Scratch("components") as scratch:
        ends = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        ends = scratch.table(ends.select(*group, F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
        ids = ends.select(*group, F.col("a").alias("id")).union(ends.select(*group, F.col("b").alias("id")))
        if group and (ends.groupBy(*group).count().agg(F.max("count")).first()[0] or 0) <= HELD:
            if vertices is not None:
                alone = vertices.where(F.col("id").isNotNull()).select(*group, F.col("id").alias("a"), F.col("id").alias("b"))
                ends = ends.union(alone.distinct())
            return scratch.result(_solve_groups(ends, group))
        if vertices is not None:
            ids = ids.union(vertices.select(*group, "id"))
        links = ends.where("a <> b")
        links = scratch.table(links.union(links.select(*group, "b", "a")).distinct())

        pointers: list[DataFrame] = []
        while not links.isEmpty():
            rank = [F.struct(F.xxhash64(F.lit(len(pointers)), c), F.col(c).alias("to")) for c in ("a", "b")]
            lowest = links.groupBy(*group, "a").agg(F.min(rank[1]).alias("best"))
            pointers.append(scratch.table(lowest.select(*group, "a", F.least("best", rank[0])["to"].alias("to"))))
            moved = links
            for _ in range(2):  # each pass moves one end and turns the edge round
                moved = moved.join(pointers[-1], [*group, "a"]).select(
                    *group, F.col("b").alias("a"), F.col("to").alias("b")
                )
            shorter = scratch.table(moved.where("a <> b").distinct())
            scratch.drop(links)
            links = shorter

        roots = ids.distinct().withColumn("root", F.col("id"))
        if pointers:
            last = pointers.pop()
            while pointers:
                onward = last.select(*group, F.col("a").alias("to"), F.col("to").alias("end"))
                step = pointers.pop().join(onward, [*group, "to"], "left")
                last = scratch.table(step.select(*group, "a", F.coalesce("end", "to").alias("to")))
            roots = roots.join(last.withColumnRenamed("a", "id"), [*group, "id"], "left")
            roots = roots.withColumn("root", F.coalesce("to", "id"))
        sizes = roots.groupBy(*group, "root").agg(F.min("id").alias("component"), F.count("*").alias("component_size"))
        out = roots.select(*group, "id", "root").join(sizes, [*group, "root"])
        return scratch.result(out.select(*group, "id", "component", "component_size"))
