"""Time-ordered event jobs against SQL, and on rows made up by hand."""

import os

import duckdb
import pytest

from relgraph.plans import coverage, insurer_graph
from relgraph.sources.tables import Tables


@pytest.mark.parametrize("job, sql", [(coverage.coverage_at_event, coverage.COVERAGE_AT_EVENT_SQL), (coverage.late_prescriptions, coverage.LATE_PRESCRIPTIONS_SQL),
                                      (coverage.sequence_label_window, coverage.SEQUENCE_LABEL_WINDOW_SQL)])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_agrees_with_sql(spark, request, job, sql, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("coverage", "hospital_stays", "prescriptions", "persons", "diagnoses", "drugs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    assert sorted(map(repr, map(tuple, job(spark, folder).collect()))) == sorted(map(repr, con.execute(sql).fetchall()))


def test_longer_window_gives_the_sequence_label(spark, small_dir):
    from relgraph.plans.toy import sequence_label

    every = {r.pid: r.label for r in sequence_label(spark, small_dir).collect()}
    assert {r.pid: r.label for r in coverage.sequence_label_window(spark, small_dir, window=200_000).collect()} == every


def test_graph_load_resumes_after_a_stop_inside_a_batch(spark, small_dir, tmp_path):
    store, tables = str(tmp_path / "graph"), Tables(spark, small_dir)
    insurer_graph.load(spark, tables, store=store, stop_after=1)
    os.makedirs(os.path.join(store, "edge_batches", "batch=1", "_temporary", "0"))  # what a stopped write leaves
    resumed, _ = insurer_graph.load(spark, tables, store=store)
    whole = insurer_graph.stored_graph(spark, small_dir)
    rows = lambda df: sorted(map(repr, df.select(sorted(df.columns)).collect()))
    assert rows(resumed.edges) == rows(whole.edges) and resumed.members.count() == whole.members.count()


def test_neighbours_of_chosen_members(spark, small_dir):
    every = insurer_graph.match_one_hop(spark, small_dir).collect()
    chosen = every[0].kvnr
    found = insurer_graph.match_one_hop(spark, small_dir, [chosen, "unknown"]).collect()
    assert sorted(map(repr, found)) == sorted(repr(r) for r in every if r.kvnr == chosen)
