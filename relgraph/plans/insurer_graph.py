"""The insurer's member-diagnosis property graph, kept as versioned Parquet snapshots.

Member nodes carry kvnr, age, encoded gender and the label; a diagnosis node is
one distinct (icd, stay days, letter); an edge links a member to a diagnosis node
once. A load merges members, then diagnosis nodes, then edges in hash batches.
Each finished batch is committed as its own folder, so a load that stops can be
resumed and only the missing batches run; because every merge is a set union,
loading the same input again adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.column_encoders import ColumnEncoder, encode_columns
from relgraph.functions.dates import floor_days
from relgraph.functions.encoders import fit_max_abs, not_test
from relgraph.functions.hashing import row_key
from relgraph.functions.text import code_letter, letter_indicator, trim_ws
from relgraph.operators.graph import check_constant_width
from relgraph.operators.ids import number_rows
from relgraph.operators.property_graph import (detach_delete as delete_nodes, duplicate_keys,
                                               merge_distinct, merge_nodes)
from relgraph.plans.insurer import MEMBER_CURRENT_SNAPSHOT_SQL, current_members, member_features
from relgraph.sources.storage import committed, materialize, new_path, resume_parquet, write_parquet
from relgraph.sources.tables import Tables

RELATION = "has_diagnosis"
DIAGNOSIS_KEY = ("icd", "stay_days", "letter")
EDGE_KEY = ("kvnr", "icd", "stay_days")

MEMBER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("kvnr", T.StringType()),
    T.StructField("age", T.DoubleType()), T.StructField("gender", T.LongType()),
    T.StructField("label", T.BooleanType())])
DIAGNOSIS_SCHEMA = T.StructType([
    T.StructField("icd", T.StringType()), T.StructField("stay_days", T.LongType()),
    T.StructField("letter", T.StringType())])
EDGE_SCHEMA = T.StructType([
    T.StructField("kvnr", T.StringType()), T.StructField("icd", T.StringType()),
    T.StructField("stay_days", T.LongType()), T.StructField("letter", T.StringType())])


@dataclass
class Snapshot:
    members: DataFrame
    diagnoses: DataFrame
    edges: DataFrame
    stays: DataFrame | None = None  # what the last load was offered


def empty_snapshot(spark: SparkSession) -> Snapshot:
    return Snapshot(spark.createDataFrame([], MEMBER_SCHEMA), spark.createDataFrame([], DIAGNOSIS_SCHEMA),
                    spark.createDataFrame([], EDGE_SCHEMA))


def member_rows(features: DataFrame) -> DataFrame:
    """Member node properties: kvnr, age and encoded gender as in the feature table, and label."""
    return features.select("kvnr", "age", F.col("gender_encoded").alias("gender"), "label")


def stay_rows(t: Tables) -> DataFrame:
    """Stay rows with the diagnosis key: trimmed icd, stay days from birth, letter.

    Stays of unknown members keep a null birth date, hence null stay days.
    """
    cur = current_members(t.members).select("kvnr", "birth_date")
    stays = t.hospital_stays.join(cur, on="kvnr", how="left")
    return stays.select("kvnr", trim_ws(F.col("icd")).alias("icd"),
                        floor_days(F.col("birth_date"), F.col("admitted_at")).alias("stay_days"),
                        code_letter(F.col("icd")).alias("letter"),
                        F.col("birth_date").isNotNull().alias("known"))


def diagnosis_rows(stays: DataFrame) -> DataFrame:
    return stays.where(F.col("known") & F.col("icd").isNotNull()).select(*DIAGNOSIS_KEY)


def edge_rows(stays: DataFrame, diagnoses: DataFrame, match_cols=DIAGNOSIS_KEY) -> DataFrame:
    """Stays matched to existing diagnosis nodes on ``match_cols``; no match, no edge.

    Matching on the full node key links a member only to its own occurrences;
    matching on the code alone would link it to every member's node with that code.
    """
    st = stays.where(F.col("known") & F.col("icd").isNotNull()).select("kvnr", *[F.col(c).alias(f"_s_{c}") for c in DIAGNOSIS_KEY])
    cond = None
    for c in match_cols:
        term = st[f"_s_{c}"].eqNullSafe(diagnoses[c])
        cond = term if cond is None else cond & term
    matched = st.join(diagnoses, on=cond, how="inner")
    return matched.select("kvnr", *DIAGNOSIS_KEY).distinct()


def create_missing_members(members: DataFrame, stays: DataFrame) -> DataFrame:
    """Member nodes for stay kvnrs that have none yet (properties unknown)."""
    new = stays.select("kvnr").distinct().withColumn("age", F.lit(None).cast("double")) \
        .withColumn("gender", F.lit(None).cast("long")).withColumn("label", F.lit(None).cast("boolean"))
    return merge_nodes(members, new, ["kvnr"])


def load(spark: SparkSession, t: Tables, store: str | None = None, batches: int = 4,
         stop_after: int | None = None, base: Snapshot | None = None, features: DataFrame | None = None) -> tuple[Snapshot, dict]:
    """Upsert members, diagnosis nodes and edges into the graph stored under ``store``.

    Returns the new snapshot and load counts. ``stop_after`` ends the edge load after
    that many batches (as a stopped run would); calling ``load`` again with the same
    ``store`` resumes with the batches that are not yet committed. A write that was stopped
    midway is done again in its folder; rows it may have left there are merged as repeats.
    ``features``: the members' feature table, if the caller has it already.
    """
    store = store or new_path(spark, "insurer_graph")
    base = base or empty_snapshot(spark)
    members_path = f"{store}/members"
    if not committed(spark, members_path):
        rows = member_rows(features or member_features(t))
        resume_parquet(merge_nodes(base.members, rows, ["kvnr"]), members_path)
    members = spark.read.parquet(members_path).dropDuplicates(["kvnr"])

    stays = materialize(stay_rows(t), "offered_stays")  # read by every batch
    diag_path = f"{store}/diagnoses"
    if not committed(spark, diag_path):
        resume_parquet(merge_distinct(base.diagnoses, diagnosis_rows(stays), DIAGNOSIS_KEY), diag_path)
    diagnoses = spark.read.parquet(diag_path).dropDuplicates(DIAGNOSIS_KEY)

    bucket = F.pmod(row_key(*[F.col(c) for c in stays.columns]), F.lit(batches))
    done = 0
    for b in range(batches):
        path = f"{store}/edge_batches/batch={b}"
        if committed(spark, path):
            continue
        if stop_after is not None and done >= stop_after:
            return Snapshot(members, diagnoses, base.edges, stays), {"stopped": True}
        resume_parquet(edge_rows(stays.where(bucket == b), diagnoses), path)
        done += 1
    loaded = spark.read.parquet(f"{store}/edge_batches").drop("batch")
    edges_path = f"{store}/edges"
    if not committed(spark, edges_path):
        resume_parquet(merge_distinct(base.edges, loaded, ["kvnr", *DIAGNOSIS_KEY]), edges_path)
    edges = spark.read.parquet(edges_path).dropDuplicates(["kvnr", *DIAGNOSIS_KEY])
    return Snapshot(members, diagnoses, edges, stays), {"rows_loaded": stays.count()}


def stored_graph(spark: SparkSession, data_dir: str) -> Snapshot:
    snap, _ = load(spark, Tables(spark, data_dir))
    return snap


# ---------------------------------------------------------------- registered jobs

CURRENT_STAYS_SQL = f"""
WITH cur AS ({MEMBER_CURRENT_SNAPSHOT_SQL})
SELECT s.kvnr, regexp_replace(s.icd, '^\\s+|\\s+$', '', 'g') AS icd,
       CAST(floor((epoch_us(s.admitted_at) - epoch_us(cur.birth_date)) / 86400000000.0) AS BIGINT) AS stay_days,
       CASE WHEN regexp_replace(s.icd, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
            ELSE lower(substring(regexp_replace(s.icd, '^\\s+|\\s+$', '', 'g'), 1, 1)) END AS letter
FROM hospital_stays s JOIN cur ON s.kvnr = cur.kvnr
WHERE s.icd IS NOT NULL
"""


def insurer_graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current members and hospital stays into a new property-graph snapshot.

    Also writes the duplicate-key report and the load counts next to the snapshot.
    """
    t = Tables(spark, data_dir)
    store = new_path(spark, "insurer_graph")
    snap, counts = load(spark, t, store)
    write_parquet(duplicate_keys(snap.members, "kvnr"), f"{store}/duplicate_keys")
    write_parquet(load_count_rows(spark, snap, counts["rows_loaded"]), f"{store}/load_counts")
    return snap.edges.select("kvnr", "icd", "stay_days", "letter")


INSURER_GRAPH_UPSERT_SQL = f"SELECT DISTINCT kvnr, icd, stay_days, letter FROM ({CURRENT_STAYS_SQL})"


def merge_entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member nodes merged into an empty snapshot, then the same members merged again
    (which adds nothing); each snapshot written to a new folder."""
    cur = current_members(Tables(spark, data_dir).members).select("kvnr", "gender", "birth_date", "death_date")
    schema = T.StructType([T.StructField("id", T.LongType()), *cur.schema.fields])
    snap = spark.createDataFrame([], schema)
    keys = ["kvnr", "gender", "birth_date", "death_date"]
    for _ in range(2):
        merged = merge_nodes(snap, cur, keys)
        path = write_parquet(merged, new_path(spark, "member_nodes"))
        snap = spark.read.parquet(path)
    return snap


def merge_event_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One diagnosis node per distinct (icd, stay days, letter), merged twice into a snapshot."""
    spark_rows = diagnosis_rows(stay_rows(Tables(spark, data_dir)))
    snap = spark.createDataFrame([], DIAGNOSIS_SCHEMA)
    for _ in range(2):
        path = write_parquet(merge_distinct(snap, spark_rows, DIAGNOSIS_KEY), new_path(spark, "diagnosis_nodes"))
        snap = spark.read.parquet(path)
    return snap


MERGE_EVENT_NODES_SQL = f"SELECT DISTINCT icd, stay_days, letter FROM ({CURRENT_STAYS_SQL})"


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-to-diagnosis edges added once; missing member nodes are created and stays
    without a matching diagnosis node give no edge."""
    t = Tables(spark, data_dir)
    stays = stay_rows(t)
    diagnoses = diagnosis_rows(stays).distinct()
    members = spark.createDataFrame([], MEMBER_SCHEMA)
    members = create_missing_members(members, stays)
    write_parquet(members, new_path(spark, "edge_load_members"))
    edges = spark.createDataFrame([], EDGE_SCHEMA)
    for _ in range(2):
        edges = merge_distinct(edges, edge_rows(stays, diagnoses), ["kvnr", *DIAGNOSIS_KEY])
    return edges.select(*EDGE_KEY)


MERGE_EDGES_SQL = f"SELECT DISTINCT kvnr, icd, stay_days FROM ({CURRENT_STAYS_SQL})"


def detach_delete(spark: SparkSession, data_dir: str, kvnrs: list[str] | None = None) -> DataFrame:
    """Delete chosen member nodes (default all) with every edge touching them; returns the
    remaining edges and writes the new node and edge snapshots."""
    snap = stored_graph(spark, data_dir)
    keys = snap.members.select("kvnr") if kvnrs is None else \
        spark.createDataFrame([(k,) for k in kvnrs], "kvnr string")
    members, edges = delete_nodes(snap.members, snap.edges, keys, "kvnr")
    write_parquet(members, new_path(spark, "members_after_delete"))
    path = write_parquet(edges, new_path(spark, "edges_after_delete"))
    return spark.read.parquet(path).select(*EDGE_KEY)


def match_one_hop(spark: SparkSession, data_dir: str, kvnrs: list[str] | None = None) -> DataFrame:
    """Diagnosis neighbours and their properties for the listed member numbers, by default all."""
    t = Tables(spark, data_dir)
    snap = stored_graph(spark, data_dir)
    keys = t.members.select("kvnr").distinct() if kvnrs is None else spark.createDataFrame([(k,) for k in kvnrs], "kvnr string")
    return snap.edges.join(keys, on="kvnr", how="left_semi").select("kvnr", *DIAGNOSIS_KEY)


MATCH_ONE_HOP_SQL = INSURER_GRAPH_UPSERT_SQL


def collect_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member with edges, the icd codes of its diagnosis nodes, sorted."""
    snap = stored_graph(spark, data_dir)
    return snap.edges.groupBy("kvnr").agg(F.sort_array(F.collect_list("icd")).alias("names"))


# Per member with edges, the icd codes of its linked diagnosis nodes in code-point order.
COLLECT_NEIGHBORS_SQL = f"SELECT kvnr, list(icd ORDER BY icd) AS names FROM ({INSURER_GRAPH_UPSERT_SQL}) GROUP BY kvnr"


def load_count_rows(spark: SparkSession, snap: Snapshot, rows_loaded: int) -> DataFrame:
    stats = snap.edges.agg(F.count(F.lit(1)).alias("edges_created"),
                           F.count_distinct(F.struct(*[F.col(c) for c in DIAGNOSIS_KEY])).alias("nodes_linked"))
    return stats.select(F.lit(rows_loaded).cast("long").alias("rows_loaded"), "edges_created", "nodes_linked")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay rows offered to the edge load, distinct edges created, distinct diagnosis nodes linked."""
    snap, counts = load(spark, Tables(spark, data_dir))
    return load_count_rows(spark, snap, counts["rows_loaded"])


LOAD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM hospital_stays) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT kvnr, icd, stay_days, letter FROM ({CURRENT_STAYS_SQL}))) AS edges_created,
       (SELECT count(*) FROM (SELECT DISTINCT icd, stay_days, letter FROM ({CURRENT_STAYS_SQL}))) AS nodes_linked
"""


def edge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any twenty member-relation-diagnosis triples of the stored graph."""
    snap = stored_graph(spark, data_dir)
    return snap.edges.select("kvnr", F.lit(RELATION).alias("relation"), "icd").limit(20)


def key_mapping(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Distinct keys numbered densely from 0."""
    keys = df.select(*cols).distinct()
    return number_rows(keys, id_col, [row_key(*[F.col(c) for c in cols]), *[F.col(c) for c in cols]])


def remap_edges(edges: DataFrame, members_map: DataFrame, diag_map: DataFrame) -> DataFrame:
    """Both edge ends as dense ids; an end without a mapping fails the job."""
    out = edges.join(members_map.withColumnRenamed("pos", "src"), on="kvnr", how="left")
    dm = diag_map.select(*[F.col(c).alias(f"_d_{c}") for c in DIAGNOSIS_KEY], F.col("pos").alias("dst"))
    cond = None
    for c in DIAGNOSIS_KEY:
        term = out[c].eqNullSafe(dm[f"_d_{c}"])
        cond = term if cond is None else cond & term
    out = out.join(dm, on=cond, how="left")
    checked = F.when(F.col("src").isNull() | F.col("dst").isNull(),
                     F.raise_error(F.lit("edge end without a node mapping"))).otherwise(F.lit(True))
    return out.where(checked).select("src", "dst", *EDGE_KEY)


def remap_edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-to-diagnosis edges with both ends mapped to dense node ids."""
    snap = stored_graph(spark, data_dir)
    members_map = key_mapping(snap.members, ["kvnr"], "pos")
    diag_map = key_mapping(snap.diagnoses, list(DIAGNOSIS_KEY), "pos")
    return remap_edges(snap.edges, members_map, diag_map)


def encode_nodes(spark: SparkSession, data_dir: str, columns: Sequence[tuple[str, str]] = (("letter", "letter"), ("stay_days", "number")),
                 encoders: Mapping[str, ColumnEncoder] | None = None) -> DataFrame:
    """Diagnosis nodes as feature vectors, numbered densely by key. ``columns`` pairs each column with the name of its
    encoder, in the order of their parts of ``x``; ``encoders`` adds encoders of the caller."""
    nodes = diagnosis_rows(stay_rows(Tables(spark, data_dir)))
    x = encode_columns(nodes.schema, columns, encoders)
    return key_mapping(nodes, list(DIAGNOSIS_KEY), "position").select(*DIAGNOSIS_KEY, "position", x.alias("x"))


# Diagnosis nodes with 26 letter indicators and the stay days; positions are left open.
ENCODE_NODES_SQL = f"""
SELECT icd, stay_days, letter, list_concat(
         list_transform(range(26), lambda i: CASE WHEN letter = chr(CAST(97 + i AS INTEGER)) THEN 1.0 ELSE 0.0 END),
         [CAST(stay_days AS DOUBLE)]) AS x
FROM ({MERGE_EVENT_NODES_SQL})
"""


def subgraph_rows(spark: SparkSession, t: Tables, split: str | None = "train") -> DataFrame:
    """Per member of ``split`` (all members when None): its member row (local id 0,
    x = [age]) and one row per linked diagnosis node (local ids 0..k-1, x = 26 letter
    indicators + scaled stay days). Every row carries the member's label and split."""
    feats = materialize(member_features(t), "member_features")
    snap, _ = load(spark, t, features=feats)
    days = snap.stays.join(feats.select("kvnr", "mode"), "kvnr", "left")
    scale = fit_max_abs(days, "stay_days", not_test(F.col("mode")))
    seeds = feats if split is None else feats.where(F.col("mode") == split)
    seeds = seeds.select("kvnr", "age", "label", "mode")
    member = seeds.select(F.col("kvnr").alias("graph_id"), F.lit("member").alias("node_type"),
                          F.lit(0).cast("long").alias("local_id"), F.array(F.col("age")).alias("x"),
                          "label", F.lit(None).cast("string").alias("icd"),
                          F.lit(None).cast("long").alias("stay_days"), "mode")
    diag = snap.edges.join(seeds.select("kvnr", "label", "mode"), on="kvnr", how="inner")
    diag = number_rows(diag, "local_id", [row_key(*[F.col(c) for c in DIAGNOSIS_KEY]), *[F.col(c) for c in DIAGNOSIS_KEY]],
                       group=["kvnr"])
    scaled = F.col("stay_days").cast("double") / F.lit(scale) if scale else F.col("stay_days").cast("double")
    diag = diag.select(F.col("kvnr").alias("graph_id"), F.lit("diagnosis").alias("node_type"), "local_id",
                       F.concat(letter_indicator(F.col("letter")), F.array(scaled)).alias("x"),
                       "label", "icd", "stay_days", "mode")
    return member.unionByName(diag)


def insurer_subgraph_dataset(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Encoded, labelled one-hop diagnosis subgraphs of a split's members; writes the
    node rows and the edge index (both directions) into one folder per split."""
    rows = subgraph_rows(spark, Tables(spark, data_dir), split)
    folder = new_path(spark, f"insurer_subgraphs/split={split}")
    write_parquet(rows, f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    check_constant_width(nodes.where(F.col("node_type") == "diagnosis"), "x")
    diag = nodes.where(F.col("node_type") == "diagnosis").select("graph_id", "local_id")
    fwd = diag.select("graph_id", F.lit("member").alias("src_type"), F.lit(0).cast("long").alias("src"),
                      F.lit("diagnosis").alias("dst_type"), F.col("local_id").alias("dst"))
    rev = diag.select("graph_id", F.lit("diagnosis").alias("src_type"), F.col("local_id").alias("src"),
                      F.lit("member").alias("dst_type"), F.lit(0).cast("long").alias("dst"))
    write_parquet(fwd.unionByName(rev), f"{folder}/edge_index")
    return nodes.select("graph_id", "node_type", "local_id", "x", "label", "icd")
