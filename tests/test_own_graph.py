"""Column encoders and graphs from a caller's own spec."""

import copy
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.column_encoders import ColumnEncoder
from relgraph.plans import insurer_graph, own_graph
from relgraph.sources.storage import output_root


def sql_rows(folder, sql):
    con = duckdb.connect()
    for name in ("members", "hospital_stays", "prescriptions", "diagnoses", "drugs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_default_graph_links_events_to_their_members(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    graph = own_graph.build(spark, own_graph.MEMBER_EVENT_SPEC, own_graph.data_sources(spark, path))
    for name, table in (("stay", "hospital_stays"), ("prescription", "prescriptions")):
        nodes = graph.nodes[name].collect()
        assert sorted(r.id for r in nodes) == list(range(sql_rows(path, f"SELECT count(*) FROM {table}")[0][0]))
        assert all(len(r.x) == 26 and sum(r.x) in (0, 1) and r.y == 0 for r in nodes)
    assert {len(r.x) for r in graph.nodes["member"].collect()} == {28}
    without = {(r.relation, r.end): r.nodes for r in graph.dangling.collect()}
    assert without["assigned_to", "from"] == sql_rows(path, "SELECT count(*) FROM hospital_stays ANTI JOIN members USING (kvnr)")[0][0]
    assert without["consumed_by", "to"] == sql_rows(path, "SELECT count(DISTINCT kvnr) FROM members ANTI JOIN prescriptions USING (kvnr)")[0][0]
    edges = own_graph.graph_from_own_spec(spark, path)
    assert edges.select("relation", "src").distinct().count() == edges.count()
    found = edges.groupBy("relation", "match_value").count().collect()
    assert sorted(map(tuple, found)) == sorted(sql_rows(path, own_graph.MEMBER_EVENT_EDGES_SQL))


def made_up_sources(spark):
    left = spark.createDataFrame([(1, "a", 2.0), (1, "b", 3.0), (None, "c", 4.0), (5, None, 5.0)], "id int, x string, y double")
    right = spark.createDataFrame([(1, True), (1, None), (7, False)], "id int, label boolean")
    return {"left": own_graph.Source(left.schema, lambda: left), "right": own_graph.Source(right.schema, lambda: right)}


OWN = {"nodes": [{"name": "l", "table": "left", "features": [["x", "letter"], ["y", "number"]]}, {"name": "r", "table": "right", "features": [["id", "number"]], "label": "label"}],
       "relations": [{"name": "meets", "from": "l", "to": "r", "match": "id"}]}


def test_columns_may_be_named_as_those_of_the_graph(spark):
    graph = own_graph.build(spark, OWN, made_up_sources(spark))
    x = {r.id: r.x[26] for r in graph.nodes["l"].collect()}
    assert sorted((x[r.src], r.dst) for r in graph.edges["meets"].collect()) == sorted((v, r.id) for v in (2.0, 3.0) for r in graph.nodes["r"].collect() if r.x == [1.0])
    assert sorted(r.y for r in graph.nodes["r"].collect()) == [0, 0, 1]
    assert {r.end: r.nodes for r in graph.dangling.collect()} == {"from": 2, "to": 1}


@pytest.mark.parametrize("part, entry, field, value", [
    ("nodes", 0, "table", "unknown"), ("nodes", 0, "features", [["unknown", "number"]]), ("nodes", 0, "features", [["x", "unknown"]]),
    ("nodes", 0, "features", [["x", "number"]]), ("nodes", 1, "label", "unknown"), ("nodes", 1, "name", "l"), ("nodes", 1, "size", 3),
    ("relations", 0, "to", "unknown"), ("relations", 0, "match", "unknown"), ("relations", 0, "match", "x")])
def test_a_wrong_spec_fails_before_anything_is_written(spark, part, entry, field, value):
    spec = copy.deepcopy(OWN)
    spec[part][entry][field] = value
    before = len(glob.glob(f"{output_root(spark).removeprefix('file:')}/**", recursive=True))
    with pytest.raises(ValueError):
        own_graph.build(spark, spec, made_up_sources(spark))
    assert len(glob.glob(f"{output_root(spark).removeprefix('file:')}/**", recursive=True)) == before


def test_a_spec_can_be_written_in_yaml():
    text = """
    nodes:
      - {name: l, table: left, features: [[x, letter], [y, number]]}
      - {name: r, table: right, features: [[id, number]], label: label}
    relations:
      - {name: meets, from: l, to: r, match: id}
    """
    assert own_graph.read_spec(text) == OWN


def test_nodes_are_encoded_column_by_column(spark, small_dir):
    rows = insurer_graph.encode_nodes(spark, small_dir).collect()
    want = sql_rows(small_dir, insurer_graph.ENCODE_NODES_SQL)
    assert sorted(((r.icd, r.stay_days, r.letter, r.x) for r in rows), key=repr) == sorted(((*w[:3], [float(v) for v in w[3]]) for w in want), key=repr)
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    swapped = insurer_graph.encode_nodes(spark, small_dir, [("stay_days", "number"), ("letter", "letter")]).collect()
    assert {(r.icd, r.stay_days, r.position, *r.x[1:], r.x[0]) for r in swapped} == {(r.icd, r.stay_days, r.position, *r.x) for r in rows}
    years = ColumnEncoder((T.LongType,), lambda c: F.array(F.floor(c / 365).cast("double")))
    own = insurer_graph.encode_nodes(spark, small_dir, [("stay_days", "years")], {"years": years}).collect()
    assert {(r.stay_days // 365, *r.x) for r in own} == {(int(r.x[0]), r.x[0]) for r in own}
    with pytest.raises(ValueError, match="no column 'department'"):
        insurer_graph.encode_nodes(spark, small_dir, [("department", "letter")])
