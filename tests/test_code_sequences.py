"""Diagnosis and drug sequences against a count over all pairs of events."""

import os

import duckdb
import pytest

from relgraph.plans import code_sequences


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_counts_agree_with_all_pairs_of_events(spark, data_root, folder):
    con = duckdb.connect()
    for name in ("diagnoses", "drugs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, name)}.parquet')")
    found = code_sequences.diagnosis_drug_sequences(spark, os.path.join(data_root, folder)).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(code_sequences.DIAGNOSIS_DRUG_SEQUENCES_SQL).fetchall())
    assert all(r.persons_in_order <= r.persons_both for r in found)
