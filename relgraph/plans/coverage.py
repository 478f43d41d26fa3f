"""Events against time: insurance cover on an event's date, late-arriving prescriptions, and drugs that
soon follow a diagnosis. Each is one pass over a key's rows in time order, never a join of all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.functions.text import code_letter
from relgraph.plans.toy import EARLY_LETTER
from relgraph.sources.tables import Tables


def coverage_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hospital stay and prescription with whether the member was insured on its date.

    In date order, a member is insured if any period begun so far ends on the date or later.
    """
    t = Tables(spark, data_dir)
    no_end = F.lit(None).cast("date").alias("end")
    stays = t.hospital_stays.select(F.lit("stay").alias("event_type"), "kvnr", F.col("icd").alias("code"), F.col("admitted_at").alias("event_time"))
    drugs = t.prescriptions.select(F.lit("prescription").alias("event_type"), "kvnr", F.col("atc").alias("code"), F.col("dispensed_on").alias("event_time"))
    events = stays.unionByName(drugs).withColumn("day", F.to_date("event_time")).withColumn("end", no_end)
    periods = t.coverage.groupBy("kvnr", F.to_date("period_begin").alias("day")).agg(F.max(F.to_date("period_end")).alias("end"))
    rows = events.unionByName(periods, allowMissingColumns=True)
    until = Window.partitionBy("kvnr").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("insured", F.coalesce(F.max("end").over(until) >= F.col("day"), F.lit(False)))
            .where("event_type is not null").select("event_type", "kvnr", "code", "event_time", "insured"))


COVERAGE_AT_EVENT_SQL = """
WITH e AS (SELECT 'stay' AS event_type, kvnr, icd AS code, admitted_at AS event_time FROM hospital_stays
           UNION ALL SELECT 'prescription', kvnr, atc, dispensed_on FROM prescriptions)
SELECT event_type, kvnr, code, event_time,
       EXISTS (SELECT 1 FROM coverage c WHERE c.kvnr = e.kvnr AND CAST(e.event_time AS DATE)
               BETWEEN CAST(c.period_begin AS DATE) AND CAST(c.period_end AS DATE)) AS insured
FROM e
"""


def late_prescriptions(spark: SparkSession, data_dir: str, load_date: str | None = None) -> DataFrame:
    """Per member and month, all prescriptions and those loaded before ``load_date``, by default before
    the next month began: the difference came late."""
    month = F.trunc("dispensed_on", "month")
    until = F.lit(load_date).cast("timestamp_ntz") if load_date else F.add_months(month, 1).cast("timestamp_ntz")
    return Tables(spark, data_dir).prescriptions.groupBy("kvnr", month.alias("month")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("loaded_at") < until).alias("known"))


LATE_PRESCRIPTIONS_SQL = """
SELECT kvnr, CAST(date_trunc('month', dispensed_on) AS DATE) AS month, count(*) AS total,
       count(*) FILTER (WHERE loaded_at < date_trunc('month', dispensed_on) + INTERVAL 1 MONTH) AS known
FROM prescriptions GROUP BY ALL
"""


def sequence_label_window(spark: SparkSession, data_dir: str, window: int = 365) -> DataFrame:
    """A person is positive when an early-letter drug follows an early-letter diagnosis within ``window`` days.

    For each drug the latest earlier diagnosis decides.
    """
    t = Tables(spark, data_dir)
    diagnoses = t.diagnoses.select("pid", F.col("diagnosis_code").alias("code"), F.col("diagnosis_date").alias("at"), F.col("diagnosis_date").alias("diagnosed"))
    drugs = t.drugs.select("pid", F.col("drug_code").alias("code"), F.col("drug_date").alias("at"), F.lit(None).cast("timestamp_ntz").alias("diagnosed"))
    early = diagnoses.unionByName(drugs).where((code_letter(F.col("code")) <= F.lit(EARLY_LETTER)) & F.col("at").isNotNull()).distinct()
    earlier = Window.partitionBy("pid").orderBy("at", F.col("diagnosed").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    soon = F.col("diagnosed").isNull() & (F.col("at") <= F.max("diagnosed").over(earlier) + F.make_dt_interval(F.lit(window)))
    per = early.select("pid", soon.alias("soon")).groupBy("pid").agg(F.bool_or("soon").alias("label"))
    return t.persons.select("pid").join(per, "pid", "left").select("pid", F.coalesce("label", F.lit(False)).alias("label"))


SEQUENCE_LABEL_WINDOW_SQL = """
WITH a AS (SELECT pid, diagnosis_date AS d FROM diagnoses
           WHERE lower(substring(regexp_replace(diagnosis_code, '^\\s+|\\s+$', '', 'g'), 1, 1)) BETWEEN '!' AND 'k'),
b AS (SELECT pid, drug_date AS d FROM drugs
      WHERE lower(substring(regexp_replace(drug_code, '^\\s+|\\s+$', '', 'g'), 1, 1)) BETWEEN '!' AND 'k')
SELECT pid, pid IN (SELECT a.pid FROM a JOIN b ON a.pid = b.pid AND b.d > a.d AND b.d <= a.d + INTERVAL 365 DAY) AS label FROM persons
"""
