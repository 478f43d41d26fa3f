"""Ingest rules, embeddings and attribution shares on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relgraph.functions.embeddings import embedding_table, hashed_text_model, lookup_embeddings
from relgraph.sources.ingest import validate


def test_ingest_reasons_for_codes_and_missing_values(spark):
    # made-up stays: good codes with padding and lower case, a code without its dot,
    # pasted free text, and a missing admission time
    rows = [("A000000001", " e11.9 ", "2000-01-01 00:00:00"), ("A000000001", "E11", "2000-01-01 00:00:00"),
            ("A000000002", "E119", "2000-01-01 00:00:00"), ("A000000003", "pain in the left knee", "2000-01-01 00:00:00"),
            ("A000000004", "K2.30", "2000-01-01 00:00:00"), ("A000000005", "Z99.12", None),
            ("A000000006", None, "2000-01-01 00:00:00"), ("A000000006", "E11.9", "2000-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "kvnr string, icd string, admitted_at string").withColumn(
        "admitted_at", F.col("admitted_at").cast("timestamp_ntz"))
    got = [r["_reason"] for r in validate(df, "hospital_stays").collect()]
    assert got == [None, None, "bad icd format", "bad icd format", "bad icd format", "missing admitted_at",
                   "missing icd", None]


def test_ingest_drug_and_diagnosis_formats(spark):
    drugs = spark.createDataFrame([("1", " qf", "2000-01-01"), ("1", "Q1", "2000-01-01"), ("1", "QFA", "2000-01-01")],
                                  "pid string, drug_code string, drug_date string")
    assert [r["_reason"] for r in validate(drugs, "drugs").collect()] == [None, "bad drug_code format",
                                                                          "bad drug_code format"]
    diag = spark.createDataFrame([("1", "k3", "x"), ("1", "K33", "x")], "pid string, diagnosis_code string, diagnosis_date string")
    assert [r["_reason"] for r in validate(diag, "diagnoses").collect()] == [None, "bad diagnosis_code format"]


def test_embeddings_equal_for_equal_values_and_fail_on_unknown(spark):
    rows = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", "a"), ("p4", None)], "pid string, letter string")
    table = embedding_table(rows, "letter", hashed_text_model(dim=8))
    out = {(r["pid"]): r["vector"] for r in lookup_embeddings(rows, "letter", table).collect()}
    assert out["p1"] == out["p3"] and out["p1"] != out["p2"] and out["p4"] is None
    assert np.linalg.norm(out["p1"]) == pytest.approx(1.0)
    partial = table.where(F.col("value") == "a")
    with pytest.raises(Exception, match="no embedding for value b"):
        lookup_embeddings(rows, "letter", partial).collect()
