"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema (instead of inferring it) keeps types stable
across files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()
_D = T.DoubleType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # toy clinical set
    "persons": _schema(("pid", _S), ("gender", _S), ("birthday", _TS)),
    "diagnoses": _schema(("pid", _S), ("diagnosis_code", _S), ("diagnosis_date", _TS)),
    "drugs": _schema(("pid", _S), ("drug_code", _S), ("drug_date", _TS)),
    # health-insurer set
    "members": _schema(("kvnr", _S), ("gender", _S), ("birth_date", _TS),
                       ("death_date", _TS), ("updated_at", _TS)),
    "coverage": _schema(("kvnr", _S), ("period_begin", _TS), ("period_end", _TS)),
    "hospital_stays": _schema(("kvnr", _S), ("icd", _S), ("admitted_at", _TS),
                              ("discharged_at", _TS), ("department", _S),
                              ("admission_type", _S)),
    "prescriptions": _schema(("kvnr", _S), ("atc", _S), ("dispensed_on", _TS),
                             ("loaded_at", _TS)),
    # retail-bank set
    "loans": _schema(("loan_id", _L), ("account_id", _L), ("granted_on", _DATE),
                     ("amount", _D), ("duration", _L), ("payments", _D), ("status", _S)),
    "bank_trans": _schema(("trans_id", _L), ("account_id", _L), ("trans_date", _DATE),
                          ("trans_type", _S), ("operation", _S), ("amount", _D),
                          ("balance", _D), ("k_symbol", _S)),
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables under one folder: ``Tables(spark, d).persons``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
