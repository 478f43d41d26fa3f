"""Raw table ingest: read with declared schemas, validate, quarantine bad rows.

A row is bad when a column later jobs need is null (the event code or time,
birth dates, the account, amount or date of money rows) or when its trimmed,
upper-cased code does not fit the code format of its table. Bad rows go to one
quarantine table with the table name, the first failing reason and the row as
JSON; kept rows are written unchanged, exact repeats included. Counts are read
back from the written files, so the input is scanned once per output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.sources.storage import new_path, write_parquet
from relgraph.sources.tables import RAW_TABLES, read_table

# Code formats, checked on the trimmed, upper-cased value.
CODE_FORMATS = {
    "diagnoses": ("diagnosis_code", r"^[A-Z][0-9]$"),
    "drugs": ("drug_code", r"^[A-Z]{2}$"),
    "hospital_stays": ("icd", r"^[A-Z][0-9]{2}(\.[0-9]{1,2})?$"),
    "prescriptions": ("atc", r"^[A-Z][0-9]{2}[A-Z]{2}[0-9]{2}$"),
}

# Columns that must be filled for later jobs, per table.
REQUIRED = {
    "persons": ("pid", "birthday"),
    "diagnoses": ("pid", "diagnosis_code", "diagnosis_date"),
    "drugs": ("pid", "drug_code", "drug_date"),
    "members": ("kvnr", "birth_date", "updated_at"),
    "coverage": ("kvnr", "period_begin", "period_end"),
    "hospital_stays": ("kvnr", "icd", "admitted_at"),
    "prescriptions": ("kvnr", "atc", "dispensed_on"),
    "loans": ("loan_id", "account_id", "amount", "granted_on"),
    "bank_trans": ("trans_id", "account_id", "amount", "trans_date"),
}


def rejection_reason(table: str) -> Column:
    """The first failing check of a row of ``table`` as text, or null for a good row."""
    reason = None
    checks = [(F.col(c).isNull(), f"missing {c}") for c in REQUIRED.get(table, ())]
    if table in CODE_FORMATS:
        col, pattern = CODE_FORMATS[table]
        value = F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
        checks.append((~value.rlike(pattern), f"bad {col} format"))
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)) if reason is None else F.when(cond, F.lit(text)).otherwise(reason)
    return reason if reason is not None else F.lit(None).cast("string")


def validate(df: DataFrame, table: str) -> DataFrame:
    """``df`` with a ``_reason`` column (null for rows that are kept)."""
    return df.withColumn("_reason", rejection_reason(table))


def ingest(spark: SparkSession, data_dir: str, tables=RAW_TABLES, out_root: str | None = None
           ) -> tuple[DataFrame, dict[str, str]]:
    """Validate every table; write clean tables and one quarantine table.

    Returns one row per table (table_name, rows_read, rows_kept, rows_quarantined)
    and the written paths.
    """
    root = out_root or new_path(spark, "ingest")
    paths, counts = {}, []
    quarantine = f"{root}/quarantine"
    for name in tables:
        flagged = validate(read_table(spark, data_dir, name), name)
        cols = [c for c in flagged.columns if c != "_reason"]
        clean_path = write_parquet(flagged.where(F.col("_reason").isNull()).select(*cols), f"{root}/clean/{name}")
        bad = flagged.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*cols)).alias("row"))
        write_parquet(bad, f"{quarantine}/table_name={name}")
        paths[name] = clean_path
        kept = spark.read.parquet(clean_path).count()
        dropped = spark.read.parquet(f"{quarantine}/table_name={name}").count()
        counts.append((name, kept + dropped, kept, dropped))
    paths["quarantine"] = quarantine
    schema = "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint"
    return spark.createDataFrame(counts, schema), paths


# Rows read, kept and quarantined per table, stated in SQL over the raw tables.
INGEST_COUNTS_SQL = r"""
WITH checked AS (
  SELECT 'persons' AS t, (pid IS NULL OR birthday IS NULL) AS bad FROM persons
  UNION ALL SELECT 'diagnoses', (pid IS NULL OR diagnosis_code IS NULL OR diagnosis_date IS NULL
      OR NOT regexp_full_match(upper(regexp_replace(diagnosis_code, '^\s+|\s+$', '', 'g')), '[A-Z][0-9]')) FROM diagnoses
  UNION ALL SELECT 'drugs', (pid IS NULL OR drug_code IS NULL OR drug_date IS NULL
      OR NOT regexp_full_match(upper(regexp_replace(drug_code, '^\s+|\s+$', '', 'g')), '[A-Z]{2}')) FROM drugs
  UNION ALL SELECT 'members', (kvnr IS NULL OR birth_date IS NULL OR updated_at IS NULL) FROM members
  UNION ALL SELECT 'coverage', (kvnr IS NULL OR period_begin IS NULL OR period_end IS NULL) FROM coverage
  UNION ALL SELECT 'hospital_stays', (kvnr IS NULL OR icd IS NULL OR admitted_at IS NULL
      OR NOT regexp_full_match(upper(regexp_replace(icd, '^\s+|\s+$', '', 'g')), '[A-Z][0-9]{2}(\.[0-9]{1,2})?'))
      FROM hospital_stays
  UNION ALL SELECT 'prescriptions', (kvnr IS NULL OR atc IS NULL OR dispensed_on IS NULL
      OR NOT regexp_full_match(upper(regexp_replace(atc, '^\s+|\s+$', '', 'g')), '[A-Z][0-9]{2}[A-Z]{2}[0-9]{2}'))
      FROM prescriptions
  UNION ALL SELECT 'loans', (loan_id IS NULL OR account_id IS NULL OR amount IS NULL OR granted_on IS NULL) FROM loans
  UNION ALL SELECT 'bank_trans', (trans_id IS NULL OR account_id IS NULL OR amount IS NULL OR trans_date IS NULL)
      FROM bank_trans
)
SELECT t AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_kept,
       count(*) FILTER (WHERE bad)::BIGINT AS rows_quarantined
FROM checked GROUP BY t
"""
