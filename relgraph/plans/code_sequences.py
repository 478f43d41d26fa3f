"""Which drugs follow which diagnoses, over all persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.text import trim_ws
from relgraph.sources.tables import Tables

DIAGNOSIS_CODE = "^[A-Z][0-9]$"
DRUG_CODE = "^[A-Z]{2}$"


def _codes(events: DataFrame, code: str, date: str, pattern: str, when: Column) -> DataFrame:
    """One date for each person and well-formed code."""
    rows = events.select("pid", F.upper(trim_ws(F.col(code))).alias(code), date)
    return rows.where(F.col(code).rlike(pattern) & F.col(date).isNotNull()).groupBy("pid", code).agg(when)


def diagnosis_drug_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of diagnosis code and drug code, the persons who have both, and those in whom some such diagnosis
    came before some such drug.

    Only the first date of a diagnosis and the last date of a drug matter. So events are never paired: each person
    comes down to at most 260 diagnosis codes and 676 drug codes, however many events there are, and pairs of codes
    are counted before they are shuffled.
    """
    t = Tables(spark, data_dir)
    diagnoses = _codes(t.diagnoses, "diagnosis_code", "diagnosis_date", DIAGNOSIS_CODE, F.min("diagnosis_date").alias("first"))
    drugs = _codes(t.drugs, "drug_code", "drug_date", DRUG_CODE, F.max("drug_date").alias("last"))
    return diagnoses.join(drugs, "pid").groupBy("diagnosis_code", "drug_code").agg(
        F.count(F.lit(1)).alias("persons_both"), F.count_if(F.col("first") < F.col("last")).alias("persons_in_order"))


# Counted over all pairs of a person's events.
DIAGNOSIS_DRUG_SEQUENCES_SQL = f"""
WITH a AS (SELECT pid, upper(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g')) AS diagnosis_code, diagnosis_date FROM diagnoses),
b AS (SELECT pid, upper(regexp_replace(drug_code, '^\\s+|\\s+$', '', 'g')) AS drug_code, drug_date FROM drugs)
SELECT diagnosis_code, drug_code, count(DISTINCT pid) AS persons_both,
       count(DISTINCT pid) FILTER (diagnosis_date < drug_date) AS persons_in_order
FROM a JOIN b USING (pid)
WHERE regexp_matches(diagnosis_code, '{DIAGNOSIS_CODE}') AND regexp_matches(drug_code, '{DRUG_CODE}')
  AND diagnosis_date IS NOT NULL AND drug_date IS NOT NULL
GROUP BY diagnosis_code, drug_code
"""
