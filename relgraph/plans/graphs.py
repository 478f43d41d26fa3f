"""Graphs built from a spec, and the jobs that query them.

A spec names node types (a registered builder per type, the key and caption
columns) and relations (source type, target type and a registered edge
transform). ``build_graph`` materialises every node table, then every edge
table, each into its own new Parquet folder, checks that every node table has
one feature width, and reports the events whose edge has no target. Builder and
transform names are looked up in registries. Callers' own specs over any tables
are built by ``own_graph``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.operators.graph import (Graph, check_constant_width, collate, dangling_count,
                                      ego_subgraphs, foreign_key_edges, mark_dangling, metadata,
                                      node_table, number_nodes, packed_edges, to_homogeneous, to_undirected)
from relgraph.operators.ids import fixed_batches
from relgraph.sources.storage import materialize, new_path, write_parquet
from relgraph.sources.tables import Tables

TOY_SPEC = {
    "nodes": {
        "person": {"builder": "toy_person", "key": "pid", "caption": "pid"},
        "diagnosis": {"builder": "toy_diagnosis", "key": "pid", "caption": "code"},
        "drug": {"builder": "toy_drug", "key": "pid", "caption": "code"},
    },
    "edges": [
        {"name": "assigned_to", "from": "diagnosis", "to": "person", "transform": "foreign_key"},
        {"name": "consumed_by", "from": "drug", "to": "person", "transform": "foreign_key"},
    ],
    "task": {"target_entity": "person", "hidden_size": 32, "batch_size": 32, "epochs": 5,
             "learning_rate": 0.01},
}

LOAN_SPEC = {
    "nodes": {
        "loan": {"builder": "loan", "key": "loan_id", "caption": "loan_id"},
        "trans": {"builder": "trans", "key": "trans_id", "caption": "trans_id"},
    },
    "edges": [
        {"name": "assigned_to", "from": "trans", "to": "loan", "transform": "point_in_time"},
    ],
    "task": {"target_entity": "loan", "hidden_size": 32, "batch_size": 32, "epochs": 5,
             "learning_rate": 0.01},
}


# ---------------------------------------------------------------- builders

class _Context:
    """Shared, lazily built inputs of one graph build."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self._cache: dict[str, object] = {}

    def get(self, name: str, make: Callable[[], object]):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]


def _toy_persons(ctx: _Context) -> DataFrame:
    """Person rows, written once: the event encoders are fitted against them."""
    from relgraph.plans.toy import person_nodes
    return ctx.get("persons", lambda: materialize(person_nodes(ctx.tables), "toy_persons"))


def _toy_events(ctx: _Context) -> DataFrame:
    """Event rows, written once without their vectors, which follow from the other columns."""
    from relgraph.plans.toy import event_nodes
    return ctx.get("events", lambda: materialize(event_nodes(ctx.tables, _toy_persons(ctx)).drop("features"), "toy_events"))


def _toy_person(ctx: _Context) -> DataFrame:
    return node_table(_toy_persons(ctx)).select("id", "x", "y", "pid", "mode", "label")


def _toy_event(event_type: str) -> Callable[[_Context], DataFrame]:
    def build(ctx: _Context) -> DataFrame:
        from relgraph.plans.toy import event_features
        ev = _toy_events(ctx).where(F.col("event_type") == event_type).drop("event_type")
        ev = number_nodes(ev, derived={"features": event_features()})
        return node_table(ev, y=None).select("id", "x", "y", "pid", "code", "event_date")
    return build


def _loan_tables(ctx: _Context) -> dict:
    from relgraph.plans.loans import loan_graph_tables
    return ctx.get("loan_tables", lambda: loan_graph_tables(ctx.tables))


def _loan(ctx: _Context) -> DataFrame:
    t = _loan_tables(ctx)["loan"]
    return t.select(F.col("node_id").alias("id"), "x", "y", "loan_id", "split", "label", "account_id", "granted_on")


def _trans(ctx: _Context) -> DataFrame:
    t = _loan_tables(ctx)["trans"]
    return t.select(F.col("node_id").alias("id"), "x", "y", "trans_id", "account_id", "trans_date")


NODE_BUILDERS: dict[str, Callable[[_Context], DataFrame]] = {
    "toy_person": _toy_person,
    "toy_diagnosis": _toy_event("diagnosis"),
    "toy_drug": _toy_event("drug"),
    "loan": _loan,
    "trans": _trans,
}


def _foreign_key(ctx, src: DataFrame, dst: DataFrame, key: str) -> tuple[DataFrame, int]:
    return foreign_key_edges(src, dst, key), dangling_count(src, dst, key)


def _point_in_time(ctx, src: DataFrame, dst: DataFrame, key: str) -> tuple[DataFrame, int]:
    from relgraph.plans.loans import point_in_time_edge_table
    return point_in_time_edge_table(src, dst, id_col="id"), 0


EDGE_TRANSFORMS: dict[str, Callable] = {
    "foreign_key": _foreign_key,
    "point_in_time": _point_in_time,
}


def build_graph(spark: SparkSession, spec: dict, data_dir: str, write: bool = True,
                export: bool = False) -> Graph:
    """Every node table, then every edge table of ``spec``, each written to a new folder.

    ``export`` also writes the plain (id, x, y) and (src, dst) tables and the seed id tables."""
    ctx = _Context(spark, data_dir)
    nodes, paths = {}, {}
    for name, node in spec["nodes"].items():
        df = NODE_BUILDERS[node["builder"]](ctx)
        if write:
            path = write_parquet(df, new_path(spark, f"node_{name}"))
            df = spark.read.parquet(path)
            paths[f"node:{name}"] = path
        check_constant_width(df, "x")
        nodes[name] = df
    edges, relations, dangling = {}, {}, {}
    for edge in spec["edges"]:
        src, dst = edge["from"], edge["to"]
        key = spec["nodes"][dst]["key"]
        df, n_dangling = EDGE_TRANSFORMS[edge["transform"]](ctx, nodes[src], nodes[dst], key)
        if write:
            path = write_parquet(df, new_path(spark, f"edge_{edge['name']}"))
            df = spark.read.parquet(path)
            paths[f"edge:{edge['name']}"] = path
        edges[edge["name"]] = df
        relations[edge["name"]] = (src, dst)
        dangling[edge["name"]] = n_dangling
    if write:
        report = spark.createDataFrame(list(dangling.items()), "relation string, dangling long")
        paths["dangling"] = write_parquet(report, new_path(spark, "dangling_edge_ends"))
    if export:
        for name in spec["nodes"]:
            write_parquet(nodes[name].select("id", "x", "y"), new_path(spark, f"node_table_{name}"))
        for rel in edges:
            write_parquet(edges[rel].select("src", "dst"), new_path(spark, f"edge_table_{rel}"))
        _write_seed_ids(spark, spec, nodes)
    return Graph(nodes, edges, relations, paths, dangling)


def _write_seed_ids(spark: SparkSession, spec: dict, nodes: dict[str, DataFrame]) -> None:
    target = spec.get("task", {}).get("target_entity")
    if target not in nodes:
        return
    df = nodes[target]
    split_col = "mode" if "mode" in df.columns else "split" if "split" in df.columns else None
    if split_col is None:
        return
    for split in ("train", "test"):
        write_parquet(df.where(F.col(split_col) == split).select(F.col("id").alias("ids")),
                      new_path(spark, f"{target}_{split}_ids"))


def toy_graph(spark: SparkSession, data_dir: str, write: bool = True, export: bool = False) -> Graph:
    return build_graph(spark, TOY_SPEC, data_dir, write, export)


def loan_graph(spark: SparkSession, data_dir: str, write: bool = True, export: bool = False) -> Graph:
    return build_graph(spark, LOAN_SPEC, data_dir, write, export)


def _edge_rows(graph: Graph, with_key: str) -> DataFrame:
    parts = [graph.edges[r].select(F.lit(r).alias("relation"), "src", "dst", with_key) for r in graph.edges]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- registered jobs

def toy_graph_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toy graph: person, diagnosis and drug node tables and both event-to-person relations."""
    return _edge_rows(toy_graph(spark, data_dir, export=True), "pid")


def foreign_key_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One drug-to-person edge per drug occurrence whose person exists."""
    g = toy_graph(spark, data_dir)
    return g.edges["consumed_by"].select("src", "dst", "pid")


def to_undirected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan graph's edges in both directions: 'assigned_to' and 'rev_assigned_to'."""
    g = to_undirected(loan_graph(spark, data_dir))
    parts = [g.edges[r].select(F.lit(r).alias("relation"), "src", "dst") for r in g.relations]
    return parts[0].unionByName(parts[1])


def graph_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node types and relation triples of the toy graph after adding reverse relations."""
    return metadata(spark, to_undirected(toy_graph(spark, data_dir)))


def to_homogeneous_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All toy edges with global node ids and type tags (types in order person, diagnosis, drug)."""
    return to_homogeneous(toy_graph(spark, data_dir), ["person", "diagnosis", "drug"])


def loan_ego_rows(graph: Graph, split: str = "train") -> DataFrame:
    """(graph_id loan_id, node_type, trans_id) for each seed loan of a split."""
    loans = graph.nodes["loan"]
    seeds = loans.where(F.col("split") == split).select("id")
    rows = ego_subgraphs(seeds, [("trans", graph.edges["assigned_to"])], "loan")
    loan_keys = loans.select(F.col("id").alias("graph_id"), F.col("loan_id").alias("graph_loan"))
    trans_keys = graph.nodes["trans"].select(F.col("id").alias("node_id"), F.col("trans_id"))
    rows = rows.join(loan_keys, on="graph_id", how="inner")
    rows = rows.join(trans_keys, on="node_id", how="left")
    return rows.select(F.col("graph_loan").alias("graph_id"), "node_type",
                       F.when(F.col("node_type") == "trans", F.col("trans_id")).alias("trans_id"))


def ego_subgraphs_job(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Each seed loan with all of its one-hop transactions as its own graph."""
    return loan_ego_rows(loan_graph(spark, data_dir), split)


def collate_graphs(spark: SparkSession, data_dir: str, batch_size: int = 32, seed: int = 0,
                   epoch: int = 0) -> DataFrame:
    """Batches of train loan ego graphs packed as disjoint unions with offset node ids. The edges,
    renumbered likewise, are written beside them."""
    from relgraph.plans.loans import labelled_loans
    rows = loan_ego_rows(loan_graph(spark, data_dir), "train")
    train = labelled_loans(Tables(spark, data_dir).loans).where(F.col("split") == "train").select("loan_id")
    batches = fixed_batches(train, "loan_id", batch_size, seed, epoch).select(
        F.col("loan_id").alias("graph_id"), "batch_id", "position")
    nodes = rows.select("graph_id", "node_type", F.coalesce(F.col("trans_id"), F.col("graph_id")).alias("node_key"),
                        "trans_id")
    packed = collate(nodes.drop("trans_id"), batches)
    packed = packed.join(nodes.select("graph_id", "node_type", "node_key", "trans_id"),
                         on=["graph_id", "node_type", "node_key"], how="inner")
    packed = materialize(packed.select("batch_id", "node_type", "batch_node_id", "graph_index", "graph_id", "trans_id"),
                         "packed_loan_graphs")
    write_parquet(packed_edges(packed, "loan"), new_path(spark, "packed_loan_edges"))
    return packed


def toy_seed_batches(spark: SparkSession, data_dir: str, split: str = "train", batch_size: int = 32,
                     seed: int = 0, epoch: int = 0) -> DataFrame:
    """A split's seed persons in shuffled batches of 32 ego graphs, one row per node copy.

    Writes the packed batches with per-(batch, type) node numbers and the node-to-graph index.
    """
    g = toy_graph(spark, data_dir)
    persons = g.nodes["person"]
    seeds = persons.where(F.col("mode") == split).select("id", "pid")
    batches = fixed_batches(seeds, "pid", batch_size, seed, epoch)
    rows = ego_subgraphs(seeds.select("id"), [("diagnosis", g.edges["assigned_to"]),
                                              ("drug", g.edges["consumed_by"])], "person")
    rows = rows.join(batches.select(F.col("id").alias("graph_id"), "pid", "batch_id", "position"),
                     on="graph_id", how="inner")
    events = None
    for t in ("diagnosis", "drug"):
        part = g.nodes[t].select(F.lit(t).alias("node_type"), F.col("id").alias("node_id"), "code", "event_date")
        events = part if events is None else events.unionByName(part)
    rows = rows.join(events, on=["node_type", "node_id"], how="left")
    packed = collate(rows.select("graph_id", "node_type", F.col("node_id").alias("node_key")),
                     rows.select("graph_id", "batch_id", "position").distinct())
    write_parquet(packed, new_path(spark, "toy_seed_batches"))
    return rows.select("batch_id", F.col("pid").alias("seed_pid"), "node_type", "code", "event_date")


def node_captions(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Display value of each node in the ego graphs of the first ``k`` positive test persons."""
    g = toy_graph(spark, data_dir)
    persons = g.nodes["person"]
    chosen = (persons.where((F.col("mode") == "test") & F.col("label")).orderBy("id").limit(k)
              .select("id"))
    rows = ego_subgraphs(chosen, [("diagnosis", g.edges["assigned_to"]), ("drug", g.edges["consumed_by"])],
                         "person")
    caps = persons.select(F.lit("person").alias("node_type"), "id", F.col("pid").alias("caption"))
    for t in ("diagnosis", "drug"):
        caps = caps.unionByName(g.nodes[t].select(F.lit(t).alias("node_type"), "id", F.col("code").alias("caption")))
    out = rows.select("node_type", F.col("node_id").alias("id")).distinct()
    return out.join(caps, on=["node_type", "id"], how="inner")


def node_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person features as a node table (dense id, float x, float y); ragged widths fail."""
    from relgraph.plans.toy import person_nodes
    nodes = node_table(person_nodes(Tables(spark, data_dir)))
    check_constant_width(nodes, "x")
    path = write_parquet(nodes.select("id", "pid", "x", "y"), new_path(spark, "person_node_table"))
    return spark.read.parquet(path)


EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType(), False), T.StructField("dst", T.LongType(), False)])


def edge_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """'assigned_to' edges written as headerless src,dst CSV, read back with a declared
    schema, with ends that match no node marked as dangling."""
    g = toy_graph(spark, data_dir)
    path = new_path(spark, "assigned_to_csv")
    g.edges["assigned_to"].select("src", "dst").write.mode("errorifexists").csv(path, header=False)
    loaded = spark.read.schema(EDGE_SCHEMA).csv(path, header=False, mode="FAILFAST")
    return mark_dangling(loaded, g.nodes["diagnosis"], g.nodes["person"]).select("src", "dst", "dangling")
