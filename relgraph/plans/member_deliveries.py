"""The member graph as a store that grows delivery by delivery.

A delivery brings member records and hospital stays. Merging it writes a new snapshot beside the stored one:

- members: one node per ``kvnr`` with the latest record delivered so far. Nodes keep their ids; new ones are
  numbered after the highest.
- diagnoses: one node per distinct ``(icd, stay_days, letter)``, numbered likewise.
- edges: each member and diagnosis node once. A stay is linked in the first load in which its member is
  known, by the birth date known then.
- waiting: stays whose member has not been delivered yet. They are offered again with each later load.

All four are merged as sets, so a delivery that is merged twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.dates import floor_days
from relgraph.functions.hashing import row_key
from relgraph.functions.text import code_letter, trim_ws
from relgraph.operators.ids import number_rows
from relgraph.operators.property_graph import merge_distinct, merge_nodes
from relgraph.plans.insurer import MEMBER_FIELDS
from relgraph.plans.insurer_graph import DIAGNOSIS_KEY
from relgraph.sources.storage import new_path, write_parquet
from relgraph.sources.tables import SCHEMAS, Tables

CUT = "2018-01-01 00:00:00"
STAY = ["kvnr", "icd", "admitted_at"]


@dataclass
class MemberGraph:
    """The tables of one stored snapshot."""

    members: DataFrame
    diagnoses: DataFrame
    edges: DataFrame
    waiting: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> MemberGraph:
        fields = ", ".join(f"{f} {SCHEMAS['members'][f].dataType.simpleString()}" for f in MEMBER_FIELDS)
        key = "icd string, stay_days long, letter string"
        return cls(*(spark.createDataFrame([], schema) for schema in (
            f"id long, kvnr string, {fields}", f"id long, {key}", f"kvnr string, {key}", "kvnr string, icd string, admitted_at timestamp_ntz")))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> MemberGraph:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in ("members", "diagnoses", "edges", "waiting")))


def merge_members(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each member's latest record, the stored id or a new one. One grouping finds both."""
    record = F.struct(*MEMBER_FIELDS)
    rows = stored.select("id", "kvnr", record.alias("record")).unionByName(delivered.select(F.lit(None).cast("long").alias("id"), "kvnr", record.alias("record")))
    latest = rows.groupBy("kvnr").agg(F.max("id").alias("id"), F.max_by("record", F.col("record.updated_at")).alias("record")).select("id", "kvnr", "record.*")
    start = stored.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]
    new = number_rows(latest.where("id is null").drop("id"), "id", [row_key(F.col("kvnr")), F.col("kvnr")])
    return latest.where("id is not null").unionByName(new.withColumn("id", F.col("id") + start))


def merge_delivery(spark: SparkSession, stored: MemberGraph, members: DataFrame, stays: DataFrame, path: str | None = None) -> MemberGraph:
    """Merge member records and stays into a stored graph and write the new snapshot to ``path``, a new folder. A report
    beside it counts its nodes, its edges and the stays that wait for their member."""
    path = path or new_path(spark, "member_graph")
    known = spark.read.parquet(write_parquet(merge_members(stored.members, members), f"{path}/members"))
    offered = merge_distinct(stored.waiting, stays.where("icd is not null").withColumn("icd", trim_ws(F.col("icd"))), STAY)
    placed = offered.join(known.select("kvnr", "birth_date", F.lit(True).alias("known")), "kvnr", "left")
    placed = spark.read.parquet(write_parquet(placed, f"{path}/offered"))
    write_parquet(placed.where("known is null").select(*STAY), f"{path}/waiting")
    links = placed.where("known").select("kvnr", "icd", floor_days(F.col("birth_date"), F.col("admitted_at")).alias("stay_days"), code_letter(F.col("icd")).alias("letter"))
    write_parquet(merge_nodes(stored.diagnoses, links.select(*DIAGNOSIS_KEY), DIAGNOSIS_KEY), f"{path}/diagnoses")
    write_parquet(merge_distinct(stored.edges, links, ["kvnr", *DIAGNOSIS_KEY]), f"{path}/edges")
    merged = MemberGraph.read(spark, path)
    sizes = [(name, getattr(merged, name).count()) for name in ("members", "diagnoses", "edges", "waiting")]
    write_parquet(spark.createDataFrame(sizes, "part string, rows long"), f"{path}/report")
    return merged


def node_rows(graph: MemberGraph, id_col: str, edges_col: str) -> DataFrame:
    """Both node types in one table, each node with its id and its number of edges."""
    def linked(nodes: DataFrame, keys: list[str]) -> DataFrame:
        return nodes.join(graph.edges.groupBy(*keys).agg(F.count(F.lit(1)).alias(edges_col)), keys, "left")

    members = linked(graph.members.select("id", "kvnr"), ["kvnr"])
    diagnoses = linked(graph.diagnoses, ["icd", "stay_days"])  # the letter follows from the code
    both = members.withColumn("node_type", F.lit("member")).unionByName(diagnoses.withColumn("node_type", F.lit("diagnosis")), allowMissingColumns=True)
    return both.select("node_type", "kvnr", *DIAGNOSIS_KEY, F.col("id").alias(id_col), F.coalesce(edges_col, F.lit(0)).cast("long").alias(edges_col))


def graph_second_delivery(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """Load what was delivered before ``cut``, then merge all the rest into the stored graph. Every node with its id and
    number of edges after each of the two loads."""
    t, at = Tables(spark, data_dir), F.lit(cut).cast("timestamp_ntz")
    early, admitted = F.coalesce(F.col("updated_at") < at, F.lit(False)), F.coalesce(F.col("admitted_at") < at, F.lit(False))
    first = merge_delivery(spark, MemberGraph.empty(spark), t.members.where(early), t.hospital_stays.where(admitted))
    second = merge_delivery(spark, first, t.members.where(~early), t.hospital_stays.where(~admitted))
    before = node_rows(first, "id_before", "edges_before").select("node_type", F.col("id_before").alias("id"), "id_before", "edges_before")
    after = node_rows(second, "id", "edges_after").join(before, ["node_type", "id"], "left")  # ids never change
    return after.select("node_type", "kvnr", *DIAGNOSIS_KEY, "id_before", "id", F.coalesce("edges_before", F.lit(0)).cast("long").alias("edges_before"), "edges_after")


# Nodes with their edges after each load, and whether they are new in the second; ids are left open. A stay is dated
# from the birth date known in the load that links it.
SECOND_DELIVERY_SQL = f"""
WITH m AS (SELECT *, updated_at >= TIMESTAMP '{CUT}' AS late FROM members),
known AS (
  SELECT kvnr, bool_and(late) AS late, arg_max(birth_date, updated_at) AS birth_2,
         arg_max(birth_date, updated_at) FILTER (NOT late) AS birth_1 FROM m GROUP BY kvnr),
s AS (
  SELECT k.kvnr, regexp_replace(icd, '^\\s+|\\s+$', '', 'g') AS icd, k.late OR admitted_at >= TIMESTAMP '{CUT}' AS late,
         epoch_us(admitted_at) AS moment, epoch_us(birth_1) AS birth_1, epoch_us(birth_2) AS birth_2
  FROM hospital_stays JOIN known k USING (kvnr) WHERE icd IS NOT NULL),
e AS (
  SELECT kvnr, icd, CAST(floor((moment - CASE WHEN late THEN birth_2 ELSE birth_1 END) / 86400000000.0) AS BIGINT) AS stay_days,
         bool_and(late) AS late FROM s GROUP BY ALL)
SELECT 'member' AS node_type, k.kvnr, NULL AS icd, NULL AS stay_days, NULL AS letter, k.late AS is_new,
       count(e.kvnr) FILTER (NOT e.late) AS edges_before, count(e.kvnr) AS edges_after
FROM known k LEFT JOIN e ON k.kvnr = e.kvnr GROUP BY k.kvnr, k.late
UNION ALL
SELECT 'diagnosis', NULL, icd, stay_days, CASE WHEN icd <> '' THEN lower(substring(icd, 1, 1)) END, bool_and(late),
       count(*) FILTER (NOT late), count(*) FROM e GROUP BY icd, stay_days
"""
