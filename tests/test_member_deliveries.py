"""The member graph that grows by deliveries, over rows made up for these tests and over the given tables."""

import os
from datetime import datetime

import duckdb
import pytest

from relgraph.plans import member_deliveries as md

MEMBERS = "kvnr string, gender string, birth_date timestamp_ntz, death_date timestamp_ntz, updated_at timestamp_ntz"
STAYS = "kvnr string, icd string, admitted_at timestamp_ntz"


def deliveries(spark):
    day = lambda n: datetime(2000, 1, n)
    first = ([("A", "w", day(1), None, day(1)), ("B", "m", day(1), None, day(1)), ("B", "m", day(1), None, day(1))],
             [("A", " E11.9 ", day(5)), ("A", "E11.9", day(5)), ("C", "K1", day(6)), ("A", None, day(6)), ("Z", "K1", day(6)), ("B", "", day(2))])
    second = ([("A", "w", day(2), None, day(3)), ("C", "m", day(4), None, day(3))], [("A", "E11.9", day(9)), ("B", "K1", day(3))])
    return [(spark.createDataFrame(m, MEMBERS), spark.createDataFrame(s, STAYS)) for m, s in (first, second)]


def content(graph):
    return {name: sorted(map(str, getattr(graph, name).collect())) for name in ("members", "diagnoses", "edges", "waiting")}


def test_stays_wait_for_their_member_and_ids_stay(spark):
    (members, stays), later = deliveries(spark)
    first = md.merge_delivery(spark, md.MemberGraph.empty(spark), members, stays)
    edges = lambda graph: {(r.kvnr, r.icd, r.stay_days, r.letter) for r in graph.edges.collect()}
    assert edges(first) == {("A", "E11.9", 4, "e"), ("B", "", 1, None)}
    assert {r.kvnr for r in first.waiting.collect()} == {"C", "Z"}
    second = md.merge_delivery(spark, first, *later)
    # The new birth date of A dates its new stay only; the waiting stay of C is linked now.
    assert edges(second) == edges(first) | {("A", "E11.9", 7, "e"), ("B", "K1", 2, "k"), ("C", "K1", 2, "k")}
    assert [tuple(r) for r in second.waiting.select("kvnr").collect()] == [("Z",)]
    for part, key in (("members", ["kvnr"]), ("diagnoses", ["icd", "stay_days"])):
        ids = [{tuple(r[k] for k in key): r.id for r in getattr(g, part).collect()} for g in (first, second)]
        assert ids[0].items() <= ids[1].items() and sorted(ids[1].values()) == list(range(len(ids[1])))


def test_a_delivery_merged_twice_changes_nothing(spark):
    first, second = deliveries(spark)
    stored = md.merge_delivery(spark, md.merge_delivery(spark, md.MemberGraph.empty(spark), *first), *second)
    assert content(md.merge_delivery(spark, stored, *second)) == content(stored)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_loads_agree_with_sql(spark, data_root, folder):
    con = duckdb.connect()
    for name in ("members", "hospital_stays"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, name)}.parquet')")
    rows = md.graph_second_delivery(spark, os.path.join(data_root, folder)).collect()
    found = [(r.node_type, r.kvnr, r.icd, r.stay_days, r.letter, r.id_before is None, r.edges_before, r.edges_after) for r in rows]
    assert sorted(found, key=repr) == sorted(con.execute(md.SECOND_DELIVERY_SQL).fetchall(), key=repr)
    assert all(r.id_before in (None, r.id) for r in rows)
    assert len({(r.node_type, r.id) for r in rows}) == len(rows)
