"""Flat baselines: their inputs against SQL, their scores by what they must keep to."""

import os
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from relgraph.plans import flat_baselines as fb


def connect(folder):
    con = duckdb.connect()
    for name in ("members", "hospital_stays", "loans", "bank_trans"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loan_histories_and_scores(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = fb.loan_flat_baseline(spark, path).collect()
    want = {r[0]: r[1:] for r in connect(path).execute(fb.LOAN_HISTORIES_SQL).fetchall()}
    assert {r.loan_id for r in rows} == want.keys()
    known = lambda values: [-1e9 if v is None else v for v in values]
    for r in rows:
        assert known(r[c] for c in fb.HISTORY) == pytest.approx(known(want[r.loan_id]), rel=1e-9, abs=1e-6)
        assert (r.predicted is None) == (r.prob_1 is None) == (r.split != "test")
        assert r.predicted is None or r.predicted == int(r.prob_1 > 0.5) or r.prob_1 == 0.5


def test_transactions_from_the_grant_on_change_nothing(spark):
    """Two loans on one account, transactions on the days around both; made up for this test."""
    loans = spark.createDataFrame([(1, 7, date(2020, 1, 3)), (2, 7, date(2020, 1, 5)), (3, 8, date(2020, 1, 5))], "loan_id long, account_id long, granted_on date")
    trans = [(i, 7, date(2020, 1, day), kind, 10.0 ** i, -day * 1.0) for i, (day, kind) in enumerate([(2, "credit"), (3, "debit"), (4, "cash withdrawal"), (4, "Credit"), (5, "credit")])]
    columns = "trans_id long, account_id long, trans_date date, trans_type string, amount double, balance double"
    found = {r.loan_id: tuple(r[c] for c in fb.HISTORY) for r in fb.loan_histories(loans, spark.createDataFrame(trans + trans[:2], columns)).collect()}
    assert found == {1: (1, 1.0, 0.0, 0.0, -2.0, -2.0), 2: (4, 1.0, 10.0, 100.0, -4.0, -13 / 4), 3: (0, 0.0, 0.0, 0.0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_ages_by_letter_and_predictions(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = fb.stay_age_baseline(spark, path, trees=5).collect()
    want = {(r[0], ord(r[1]) - 97): r[2:] for r in connect(path).execute(fb.LETTER_AGES_SQL).fetchall()}
    found = {(r.kvnr, i): tuple(r[c][i] for c in fb.STATISTICS) for r in rows for i in range(26)}
    assert all(found[key] == pytest.approx(want.get(key, (0, 0, 0, 0))) for key in found) and want.keys() <= found.keys()
    assert {r.predicted for r in rows} <= {0, 1} and len({r.kvnr for r in rows}) == len(rows)
    assert sum(r.predicted == r.label for r in rows) / len(rows) > 0.6
