"""Graph algorithms implemented as iterative joins.

Each iteration is materialized, so query plans stay short and losing an executor costs only part of one iteration.
There is no iteration limit, and traversing a long chain takes a number of iterations logarithmic in its length.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
)

from placefill.operators import graph_blocks
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import first_per_key
from placefill.sources.scratch import materialize_measured

# Number of strides along a chain per iteration. The stride length then grows by the same factor.
_STRIDES = 4


def connected_components(edges: DataFrame) -> Lookup:
    """Return ``node, component`` for every endpoint of the non-null ``source, target`` edges, which are read twice.

    A component is identified by one of its nodes. Each iteration contracts every node into the lowest-hash node
    among itself and its neighbors, which shrinks any graph by a constant factor on average (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Nodes connected by a task's local edges count
    as neighbors, which saves most iterations. The per-iteration mappings are then composed in reverse order.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    mappings = []
    for seed in count():
        ranked = edges.selectExpr(
            "source", "target", f"xxhash64(source, {seed})", f"xxhash64(target, {seed})"
        )
        candidates = ranked.mapInArrow(
            graph_blocks.leaders, f"node {node_type}, rank bigint, leader {node_type}"
        )
        leader = F.min(struct("rank", "leader"))["leader"]
        mappings.append(
            Lookup.build(
                candidates.groupBy("node").agg(leader.alias("component")), "node"
            )
        )
        for end in ("source", "target"):
            edges = (
                mappings[-1]
                .renamed(node=end)
                .attach(edges, "inner")
                .drop(end)
                .withColumnRenamed("component", end)
            )
        contracted_edges = edges.filter("source <> target").select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges, metrics = materialize_measured(
            contracted_edges.distinct(), edges=F.count("*")
        )
        if metrics["edges"] == 0:
            break

    def compose(later: Lookup, earlier: Lookup) -> Lookup:
        joined = later.renamed(node="component", component="final").attach(earlier.rows)
        return Lookup.build(
            joined.select("node", coalesce("final", "component").alias("component")),
            "node",
        )

    return reduce(compose, reversed(mappings))


def follow_chains(starts: DataFrame, successors: DataFrame) -> DataFrame:
    """Return ``start, node, steps`` for every node reachable from each distinct ``start``, including itself at 0 steps.

    ``successors`` must have at most one ``target`` per ``node``. A chain ends at a node with no successor or when
    it cycles back to a visited node.
    """
    hop_cols = ["node", *(f"landing{i}" for i in range(1, _STRIDES))]

    def join_hops(df: DataFrame, jumps: Lookup) -> DataFrame:
        for source_col, target_col in zip(hop_cols, hop_cols[1:]):
            df = jumps.renamed(node=source_col, target=target_col).attach(df)
        return df

    visited = starts.select("start", col("start").alias("node"), lit(0).alias("steps"))
    jumps, stride = Lookup.build(successors, "node"), 1
    while True:
        expanded = (
            join_hops(visited, jumps)
            .select(
                "start",
                "steps",
                posexplode(array(*hop_cols)).alias("strides", "landing"),
            )
            .dropna(subset="landing")
            .groupBy("start", col("landing").alias("node"))
            .agg(F.min(col("steps") + col("strides") * stride).alias("steps"))
        )
        visited, metrics = materialize_measured(expanded, longest=F.max("steps"))
        stride *= _STRIDES
        if (metrics["longest"] or 0) < stride - 1:
            return visited
        next_jumps = join_hops(jumps.renamed(node="start", target="node").rows, jumps)
        jumps = Lookup.build(
            next_jumps.select("start", hop_cols[-1]).toDF("node", "target").dropna(),
            "node",
        )


def find_nearest_origins(
    origins: DataFrame, edges: DataFrame, bfs_iterations: int = 2
) -> DataFrame:
    """Return ``node, distance, origin`` for every node reachable from an ``origin`` along ``source, target`` edges.

    Ties in distance go to the smallest origin. A site's link graph is wide and shallow with a tail of long
    chains, so ``bfs_iterations`` rounds of breadth-first search settle most nodes, whose incoming edges are then
    dropped. Further iterations search the tail, with shortcut edges added along its chains.
    """
    edges = edges.select("source", "target", lit(1).alias("length"))
    initial_labels = origins.distinct().selectExpr(
        "origin AS node", "0 AS distance", "origin"
    )
    bfs_labels = _propagate_labels(initial_labels, edges, range(bfs_iterations))
    settled = Lookup.build(bfs_labels.select(col("node").alias("target")), "target")
    tail_edges, metrics = materialize_measured(
        settled.attach(edges, "left_anti"), edges=F.count("*")
    )

    frontier = bfs_labels.join(
        tail_edges.select(col("source").alias("node")).distinct(), "node", "left_semi"
    )
    tail_labels = _propagate_labels(
        frontier, _with_shortcuts(tail_edges, metrics["edges"]), count()
    )
    return bfs_labels.unionByName(tail_labels.filter(col("distance") > bfs_iterations))


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, iterations: Iterable[int]
) -> DataFrame:
    """Return the best ``node, distance, origin`` labels, propagating newly improved ones by one edge per iteration."""
    frontier = labels
    for _ in iterations:
        messages = (
            Lookup.build(frontier, "node").renamed(node="source").attach(edges, "inner")
        )
        candidates = labels.withColumn("new", lit(False)).unionByName(
            messages.selectExpr(
                "target AS node",
                "distance + length AS distance",
                "origin",
                "true AS new",
            )
        )
        best = first_per_key(candidates, ["node"], ["distance", "origin", "new"])
        best, metrics = materialize_measured(best, improved=count_if("new"))
        labels = best.drop("new")
        frontier = best.filter("new").drop("new")
        if metrics["improved"] == 0:
            break
    return labels


def _with_shortcuts(edges: DataFrame, edge_count: int) -> DataFrame:
    """Add weighted shortcut edges for selected walks of length 2, 4, 8 and so on.

    Each shortcut is weighted by the length of an actual walk, so distances stay exact whichever ones are added.
    Each node keeps the shortcuts from its minimum and maximum source, which covers bidirectional chains.
    """
    layers, walks, length = [edges], edges, 1
    while length < edge_count:
        min_max_edges = (
            walks.filter(col("source") != col("target"))
            .groupBy("target")
            .agg(
                array_distinct(array(F.min("source"), F.max("source"))).alias("sources")
            )
            .select(explode("sources").alias("source"), "target")
        )
        shortcuts = Lookup.build(min_max_edges, "target")
        if shortcuts.count == 0:
            break
        if length > 1:
            layers.append(shortcuts.rows.withColumn("length", lit(length)))
        walks = shortcuts.renamed(target="middle").attach(
            shortcuts.rows.withColumnRenamed("source", "middle"), "inner"
        )
        length *= 2
    return reduce(DataFrame.unionByName, layers)
