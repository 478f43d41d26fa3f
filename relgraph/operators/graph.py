"""Heterogeneous graphs held as DataFrames.

A graph is a dict of node tables ``(id, x, y, ...)`` per node type and a dict of
edge tables ``(src, dst, ...)`` per relation, with each relation's
``(src_type, dst_type)``. Everything here is a join, a union or a grouped
aggregate over those tables, so any node degree is handled by the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.hashing import row_key
from relgraph.operators.ids import number_rows

REVERSE_PREFIX = "rev_"


@dataclass
class Graph:
    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]
    relations: dict[str, tuple[str, str]]
    paths: dict[str, str] = field(default_factory=dict)
    dangling: dict[str, int] = field(default_factory=dict)

    @property
    def node_types(self) -> list[str]:
        return list(self.nodes)


def check_constant_width(nodes: DataFrame, col: str = "x") -> int:
    """The common width of a vector column; raises if widths differ."""
    row = nodes.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row["lo"] != row["hi"]:
        raise ValueError(f"feature widths differ: {row['lo']} to {row['hi']}")
    return int(row["lo"]) if row["lo"] is not None else 0


def node_table(rows: DataFrame, x: str = "features", y: str | None = "label") -> DataFrame:
    """(id, x float[], y float) plus the remaining columns; a null or false label is 0.0."""
    label = F.when(F.col(y), 1.0).otherwise(0.0) if y else F.lit(0.0)
    return rows.withColumn("x", F.col(x).cast("array<float>")).withColumn("y", label.cast("float"))


def number_nodes(rows: DataFrame, id_col: str = "id", derived: dict[str, Column] | None = None) -> DataFrame:
    """Dense ids 0..n-1 over rows; equal rows are separate nodes with consecutive ids. ``derived`` columns follow
    from the others: they are added after the rows were shuffled and sorted, and count for the order as if they stood last."""
    derived = derived or {}
    return number_rows(rows, id_col, [row_key(*[F.col(c) for c in rows.columns], *derived.values())]).withColumns(derived)


def foreign_key_edges(events: DataFrame, entities: DataFrame, key: str,
                      src_id: str = "id", dst_id: str = "id") -> DataFrame:
    """One (src event id, dst entity id) per event whose key matches an entity."""
    ev = events.select(F.col(src_id).alias("src"), key)
    en = entities.select(F.col(dst_id).alias("dst"), key)
    return ev.join(en, on=key, how="inner").select("src", "dst", key)


def dangling_count(events: DataFrame, entities: DataFrame, key: str) -> int:
    """Events whose key matches no entity (their edge has no target)."""
    return events.select(key).join(entities.select(key), on=key, how="left_anti").count()


def mark_dangling(edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """Add ``dangling``: the edge's src or dst id is missing from its node table."""
    s = src_nodes.select(F.col("id").alias("src")).distinct().withColumn("_s", F.lit(True))
    d = dst_nodes.select(F.col("id").alias("dst")).distinct().withColumn("_d", F.lit(True))
    out = edges.join(s, on="src", how="left").join(d, on="dst", how="left")
    return out.withColumn("dangling", F.col("_s").isNull() | F.col("_d").isNull()).drop("_s", "_d")


def to_undirected(graph: Graph) -> Graph:
    """Add a reverse relation for each relation between two types; symmetrise and
    deduplicate a relation within one type."""
    edges = dict(graph.edges)
    relations = dict(graph.relations)
    for rel, (src_type, dst_type) in graph.relations.items():
        e = graph.edges[rel].select("src", "dst")
        if src_type == dst_type:
            edges[rel] = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
        else:
            edges[REVERSE_PREFIX + rel] = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
            relations[REVERSE_PREFIX + rel] = (dst_type, src_type)
    return Graph(graph.nodes, edges, relations, graph.paths, graph.dangling)


def add_self_loops(graph: Graph) -> Graph:
    """Add (i, i) to relations within one node type; other relations are unchanged."""
    edges = dict(graph.edges)
    for rel, (src_type, dst_type) in graph.relations.items():
        if src_type == dst_type:
            loops = graph.nodes[src_type].select(F.col("id").alias("src"), F.col("id").alias("dst"))
            edges[rel] = graph.edges[rel].select("src", "dst").unionByName(loops).distinct()
    return Graph(graph.nodes, edges, graph.relations, graph.paths, graph.dangling)


def metadata(spark: SparkSession, graph: Graph) -> DataFrame:
    """Node types (kind 'node') and (src_type, relation, dst_type) triples (kind 'edge')."""
    rows = [("node", t, None, None) for t in graph.node_types]
    rows += [("edge", s, r, d) for r, (s, d) in graph.relations.items()]
    schema = "kind string, src_type string, relation string, dst_type string"
    return spark.createDataFrame(rows, schema)


def to_homogeneous(graph: Graph, type_order: Sequence[str]) -> DataFrame:
    """All edges with global ids: a node's local id plus the node count of earlier types."""
    offsets, total = {}, 0
    for t in type_order:
        offsets[t] = total
        total += graph.nodes[t].count()
    parts = []
    for rel, (s, d) in graph.relations.items():
        e = graph.edges[rel]
        parts.append(e.select(F.lit(rel).alias("relation"), (F.col("src") + offsets[s]).alias("src"),
                              (F.col("dst") + offsets[d]).alias("dst"), F.lit(s).alias("src_type"),
                              F.lit(d).alias("dst_type")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ego_subgraphs(seeds: DataFrame, edges: Sequence[tuple[str, DataFrame]], seed_type: str) -> DataFrame:
    """Each seed with all of its one-hop in-neighbours, as rows (graph_id, node_type, node_id).

    ``edges`` are (neighbour type, edge table into the seed type). A neighbour
    linked to two seeds is copied into both graphs; seeds without edges keep
    their own row. No neighbour cap: a hub's edges are spread by the join.
    """
    own = seeds.select(F.col("id").alias("graph_id"), F.lit(seed_type).alias("node_type"),
                       F.col("id").alias("node_id"))
    out = own
    for nb_type, e in edges:
        nb = (e.select(F.col("dst").alias("graph_id"), F.col("src").alias("node_id"))
              .join(seeds.select(F.col("id").alias("graph_id")), on="graph_id", how="left_semi")
              .select("graph_id", F.lit(nb_type).alias("node_type"), "node_id"))
        out = out.unionByName(nb)
    return out


def collate(nodes: DataFrame, batches: DataFrame) -> DataFrame:
    """Disjoint union per batch: per (batch, node type) ids 0..m-1, consecutive per graph in
    graph order, and each graph's position in the batch.

    ``nodes``: (graph_id, node_type, node_key); ``batches``: (graph_id, batch_id, position).
    Graph offsets come from per-graph counts (one row per graph); node numbers within
    a graph come from ``number_rows`` grouped by graph, which spreads a hub graph.
    """
    rows = nodes.join(batches, on="graph_id", how="inner")
    local = number_rows(rows, "_local", [row_key(F.col("node_key")), F.col("node_key")],
                        group=["graph_id", "node_type"])
    counts = rows.groupBy("batch_id", "position", "graph_id", "node_type").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    w = Window.partitionBy("batch_id", "node_type").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n", "batch_id", "position")
    out = local.join(counts, on=["graph_id", "node_type"], how="inner")
    return out.select("batch_id", "node_type", (F.col("_off") + F.col("_local")).alias("batch_node_id"),
                      F.col("position").alias("graph_index"), "graph_id", "node_key")


def packed_edges(packed: DataFrame, seed_type: str) -> DataFrame:
    """Edges from each neighbour to its graph's seed, in the node numbers that ``collate`` gave them."""
    seeds = packed.where(F.col("node_type") == seed_type).select("graph_id", F.col("batch_node_id").alias("dst"))
    return (packed.where(F.col("node_type") != seed_type).join(seeds, on="graph_id", how="inner")
            .select("batch_id", "graph_index", "node_type", F.col("batch_node_id").alias("src"), "dst"))
