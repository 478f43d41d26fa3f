"""Typed graphs built from a caller's own spec.

A spec is a dictionary (``read_spec`` reads one from YAML) with two lists:

- ``nodes``: ``name``, ``table``, ``features`` as a list of ``[column, encoder]``, and optionally ``label``, a
  column. Every row of the table becomes a node.
- ``relations``: ``name``, ``from``, ``to`` and ``match``, the column that both tables have. Each row of the first
  table is linked to every row of the second with an equal value; null equals nothing.

The whole spec is checked against the tables' schemas before anything is read or written. ``build`` then writes
into one new folder:

- ``nodes/<name>``: ``id`` from 0 without gaps, ``x``, ``y`` (0 without a label), and the columns that relations use;
- ``edges/<name>``: ``src``, ``dst``;
- ``dangling``: for each relation, how many nodes on either end have no edge of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.column_encoders import ColumnEncoder, encode_columns
from relgraph.operators.graph import check_constant_width, number_nodes
from relgraph.plans.insurer import member_features
from relgraph.sources.storage import new_path, write_parquet
from relgraph.sources.tables import SCHEMAS, Tables, read_table

#: Members with their hospital stays and prescriptions.
MEMBER_EVENT_SPEC = {
    "nodes": [
        {"name": "member", "table": "member_features", "features": [["features", "list"]], "label": "label"},
        {"name": "stay", "table": "hospital_stays", "features": [["icd", "code"]]},
        {"name": "prescription", "table": "prescriptions", "features": [["atc", "code"]]},
    ],
    "relations": [
        {"name": "assigned_to", "from": "stay", "to": "member", "match": "kvnr"},
        {"name": "consumed_by", "from": "prescription", "to": "member", "match": "kvnr"},
    ],
}


@dataclass(frozen=True)
class Source:
    """A table that specs can name. Its schema is known before it is read or computed."""

    schema: T.StructType
    read: Callable[[], DataFrame]


@dataclass
class TypedGraph:
    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]
    dangling: DataFrame
    path: str


def data_sources(spark: SparkSession, data_dir: str) -> dict[str, Source]:
    """The raw tables of a data folder, and ``member_features``: one row per member with features and label."""
    raw = {name: Source(schema, lambda name=name: read_table(spark, data_dir, name)) for name, schema in SCHEMAS.items()}
    features = T.StructType().add("kvnr", "string").add("mode", "string").add("label", "boolean").add("features", T.ArrayType(T.DoubleType()))
    return {**raw, "member_features": Source(features, lambda: member_features(Tables(spark, data_dir)).select(*features.names))}


def read_spec(text: str) -> dict:
    """A spec written in YAML."""
    import yaml

    return yaml.safe_load(text)


def _entries(spec: dict, part: str, needed: set[str], optional: set[str]) -> dict[str, dict]:
    """The entries of one list by name; fails on missing or unknown fields and on a name used twice."""
    entries = spec.get(part) or []
    for entry in entries:
        if not needed <= entry.keys() <= needed | optional:
            raise ValueError(f"an entry of {part!r} has the fields {sorted(entry)}; it needs {sorted(needed)} and may have {sorted(optional)}")
    names = [entry["name"] for entry in entries]
    if len(set(names)) < len(names):
        raise ValueError(f"{part!r} has a name twice: {sorted(names)}")
    return dict(zip(names, entries))


def check_spec(spec: dict, sources: Mapping[str, Source], encoders: Mapping[str, ColumnEncoder] | None = None) -> tuple[dict, dict]:
    """Nodes and relations by name, if all that they name exists and has the right type."""
    if unknown := spec.keys() - {"nodes", "relations"}:
        raise ValueError(f"unknown parts of the spec: {sorted(unknown)}")
    nodes = _entries(spec, "nodes", {"name", "table", "features"}, {"label"})
    relations = _entries(spec, "relations", {"name", "from", "to", "match"}, set())
    for name, node in nodes.items():
        if node["table"] not in sources:
            raise ValueError(f"node type {name!r} names the unknown table {node['table']!r}")
        schema = sources[node["table"]].schema
        encode_columns(schema, node["features"], encoders)
        if node.get("label") is not None:
            encode_columns(schema, [(node["label"], "number")])
    for name, relation in relations.items():
        kinds = []
        for end in ("from", "to"):
            if relation[end] not in nodes:
                raise ValueError(f"relation {name!r} names the unknown node type {relation[end]!r}")
            schema = sources[nodes[relation[end]]["table"]].schema
            if relation["match"] not in schema.names:
                raise ValueError(f"relation {name!r}: table {nodes[relation[end]]['table']!r} has no column {relation['match']!r}")
            kinds.append(schema[relation["match"]].dataType)
        if kinds[0] != kinds[1]:
            raise ValueError(f"relation {name!r} compares {kinds[0].simpleString()} with {kinds[1].simpleString()}")
    return nodes, relations


def build(spark: SparkSession, spec: dict, sources: Mapping[str, Source], encoders: Mapping[str, ColumnEncoder] | None = None) -> TypedGraph:
    """Check the spec, then write all its node tables, edge tables and the report of dangling ends."""
    nodes, relations = check_spec(spec, sources, encoders)
    path = new_path(spark, "typed_graph")
    tables, edges, missing = {}, {}, []
    for name, node in nodes.items():
        # Columns that relations match get a prefix of their own, so that a table may have columns named id, x or y.
        matched = sorted({r["match"] for r in relations.values() if name in (r["from"], r["to"])})
        label = F.coalesce(F.col(node["label"]).cast("double"), F.lit(0.0)) if node.get("label") else F.lit(0.0)
        x = encode_columns(sources[node["table"]].schema, node["features"], encoders)
        rows = sources[node["table"]].read().select(x.alias("x"), label.alias("y"), *[F.col(c).alias(f"on_{c}") for c in matched])
        write_parquet(number_nodes(rows).select("id", *rows.columns), f"{path}/nodes/{name}")
        tables[name] = spark.read.parquet(f"{path}/nodes/{name}")
        check_constant_width(tables[name])
    for name, relation in relations.items():
        on = f"on_{relation['match']}"
        source, target = tables[relation["from"]].select(F.col("id").alias("src"), on), tables[relation["to"]].select(F.col("id").alias("dst"), on)
        write_parquet(source.join(target, on).select("src", "dst"), f"{path}/edges/{name}")
        edges[name] = spark.read.parquet(f"{path}/edges/{name}")
        for end, side, other in (("from", source, target), ("to", target, source)):
            alone = side.join(other.select(on).distinct(), on, "left_anti").agg(F.count(F.lit(1)).alias("nodes"))
            missing.append(alone.select(F.lit(name).alias("relation"), F.lit(relation[end]).alias("node_type"), F.lit(end).alias("end"), "nodes"))
    empty = spark.createDataFrame([], "relation string, node_type string, end string, nodes long")
    write_parquet(reduce(DataFrame.unionByName, missing, empty), f"{path}/dangling")
    return TypedGraph(tables, edges, spark.read.parquet(f"{path}/dangling"), path)


def graph_from_own_spec(spark: SparkSession, data_dir: str, spec: dict | None = None) -> DataFrame:
    """Build the graph of ``spec`` from a data folder; by default members with their stays and prescriptions. All edges,
    with the value that both ends share."""
    spec = spec or MEMBER_EVENT_SPEC
    graph = build(spark, spec, data_sources(spark, data_dir))
    out = spark.createDataFrame([], "relation string, src long, dst long, match_value string")
    for relation in spec.get("relations") or []:
        shared = graph.nodes[relation["from"]].select(F.col("id").alias("src"), F.col(f"on_{relation['match']}").cast("string").alias("match_value"))
        rows = graph.edges[relation["name"]].join(shared, "src").withColumn("relation", F.lit(relation["name"]))
        out = out.unionByName(rows)
    return out


# How often each value is matched in each relation of the default spec; node ids are left open.
MEMBER_EVENT_EDGES_SQL = """
WITH m AS (SELECT DISTINCT kvnr FROM members)
SELECT 'assigned_to' AS relation, kvnr AS match_value, count(*) AS edges FROM hospital_stays SEMI JOIN m USING (kvnr) GROUP BY kvnr
UNION ALL
SELECT 'consumed_by', kvnr, count(*) FROM prescriptions SEMI JOIN m USING (kvnr) GROUP BY kvnr
"""
