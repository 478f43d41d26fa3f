"""Retail-bank workload: loans and account transactions.

A loan is good when its status is A (finished, paid) or C (running, fine).
Finished loans (A, B) train and running loans (C, D) test. Transactions become
nodes linked to every loan on their account; the point-in-time variant keeps
only transactions dated strictly before the loan was granted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.encoders import (fit_null_presence, fit_standard, fit_standards, fit_vocabularies,
                                         one_hot, standard)
from relgraph.functions.hashing import row_key
from relgraph.operators.ids import fixed_batches, number_keys, number_rows
from relgraph.sources.storage import new_path, write_parquet
from relgraph.sources.tables import Tables

GOOD_STATUS = ("A", "C")
TRAIN_STATUS = ("A", "B")
TEST_STATUS = ("C", "D")
CATEGORY_COLUMNS = ("trans_type", "operation", "k_symbol")


def unique_transactions(trans: DataFrame) -> DataFrame:
    """One row per trans_id (rows sharing a trans_id are copies)."""
    return trans.dropDuplicates(["trans_id"])


def labelled_loans(loans: DataFrame) -> DataFrame:
    label = F.coalesce(F.col("status").isin(*GOOD_STATUS), F.lit(False))
    split = (F.when(F.col("status").isin(*TRAIN_STATUS), "train")
             .when(F.col("status").isin(*TEST_STATUS), "test"))
    return loans.withColumn("label", label).withColumn("split", split)


def account_pairs(trans: DataFrame, loans: DataFrame, before_grant: bool) -> DataFrame:
    """(transaction, loan) pairs on the same account, optionally dated before the grant.

    An equi-join on account_id with a residual date filter. The hot account's
    transactions meet only its own loans, and adaptive execution splits its
    oversized join partition.
    """
    pairs = trans.join(loans.select("loan_id", "account_id", "granted_on"), on="account_id", how="inner")
    if before_grant:
        pairs = pairs.where(F.col("trans_date") < F.col("granted_on"))
    return pairs


def transaction_encoding(trans: DataFrame) -> tuple[tuple[float, float], tuple[float, float], dict, dict]:
    """Fitted statistics for the transaction features: amount and balance scalers, the
    category vocabularies and whether each category column holds nulls."""
    scales = fit_standards(trans, ["amount", "balance"])
    vocabs = fit_vocabularies(trans, list(CATEGORY_COLUMNS))
    nulls = fit_null_presence(trans, list(CATEGORY_COLUMNS))
    return scales["amount"], scales["balance"], vocabs, nulls


def category_one_hot(vocabs: dict, nulls: dict) -> Column:
    """The one-hot blocks of type, operation and purpose, concatenated; a null category
    only for a column that held nulls."""
    return F.concat(*[one_hot(F.col(c), vocabs[c], nulls[c]) for c in CATEGORY_COLUMNS])


def transaction_features(trans: DataFrame, fitted=None) -> DataFrame:
    amount, balance, vocabs, nulls = fitted or transaction_encoding(trans)
    x = F.concat(F.array(standard(F.col("amount"), *amount), standard(F.col("balance"), *balance)),
                 category_one_hot(vocabs, nulls))
    return trans.withColumn("x", x)


def loan_graph_tables(t: Tables) -> dict[str, DataFrame]:
    """Loan nodes and transaction nodes with node ids and features. Transactions are numbered without their
    copies and written once, as the encoders read them several times."""
    loans = labelled_loans(t.loans)
    loans = number_rows(loans, "node_id", [row_key(F.col("loan_id")), F.col("loan_id")])
    loans = loans.withColumn("x", F.array(F.col("amount"), F.col("duration").cast("double"), F.col("payments")))
    loans = loans.withColumn("y", F.when(F.col("label"), 1.0).otherwise(0.0))
    trans = number_keys(t.bank_trans, "trans_id", "node_id", "unique_transactions")
    trans = transaction_features(trans).withColumn("y", F.lit(0.0))
    return {"loan": loans, "trans": trans}


def point_in_time_edge_table(trans: DataFrame, loans: DataFrame, id_col: str = "node_id") -> DataFrame:
    """(src transaction node, dst loan node, trans_id, loan_id) for transactions dated
    strictly before the grant of a loan on the same account."""
    t = trans.select("trans_id", "account_id", "trans_date", F.col(id_col).alias("src"))
    loan = loans.select("loan_id", "account_id", "granted_on", F.col(id_col).alias("dst"))
    pairs = t.join(loan, on="account_id", how="inner").where(F.col("trans_date") < F.col("granted_on"))
    return pairs.select("src", "dst", "trans_id", "loan_id")


def write_loan_graph(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write node tables (id, x, y), the edge table and the split id tables; read them back.

    The edges are built from the written node tables, so node numbering runs once.
    """
    out = {}
    for kind in ("loan", "trans"):
        path = write_parquet(tables[kind], new_path(spark, f"loan_graph_{kind}_nodes"))
        out[kind] = spark.read.parquet(path)
        write_parquet(out[kind].select(F.col("node_id").alias("id"), "x", "y"),
                      new_path(spark, f"loan_graph_{kind}_node_table"))
    path = write_parquet(point_in_time_edge_table(out["trans"], out["loan"]), new_path(spark, "loan_graph_edges"))
    out["edges"] = spark.read.parquet(path)
    write_parquet(out["edges"].select("src", "dst"), new_path(spark, "loan_graph_edge_table"))
    for split in ("train", "test"):
        write_parquet(out["loan"].where(F.col("split") == split).select(F.col("node_id").alias("ids")),
                      new_path(spark, f"loan_{split}_ids"))
    return out


# ---------------------------------------------------------------- registered jobs

def status_split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan labelled good or bad by status, finished loans train and running loans test."""
    return labelled_loans(Tables(spark, data_dir).loans).select("loan_id", "status", "label", "split")


STATUS_SPLIT_LABEL_SQL = """
SELECT loan_id, status, coalesce(status IN ('A', 'C'), false) AS label,
       CASE WHEN status IN ('A', 'B') THEN 'train' WHEN status IN ('C', 'D') THEN 'test' END AS split
FROM loans
"""


def class_frequencies(spark: SparkSession, data_dir: str, column: str = "status") -> DataFrame:
    """Rows per non-null value of a column, largest first."""
    df = Tables(spark, data_dir).loans
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
            .count().orderBy(F.desc("count"), F.asc("value")))


CLASS_FREQUENCIES_SQL = """
SELECT status AS value, count(*) AS count FROM loans WHERE status IS NOT NULL
GROUP BY status ORDER BY count DESC, value ASC
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amount and balance standardised by mean and population deviation."""
    trans = unique_transactions(Tables(spark, data_dir).bank_trans)
    amount = fit_standard(trans, "amount")
    balance = fit_standard(trans, "balance")
    return trans.select("trans_id", standard(F.col("amount"), *amount).alias("amount_scaled"),
                        standard(F.col("balance"), *balance).alias("balance_scaled"))


STANDARD_SCALE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_trans),
s AS (SELECT avg(amount) AS ma, coalesce(nullif(stddev_pop(amount), 0), 1) AS sa,
             avg(balance) AS mb, coalesce(nullif(stddev_pop(balance), 0), 1) AS sb FROM t)
SELECT trans_id, (amount - ma) / sa AS amount_scaled, (balance - mb) / sb AS balance_scaled
FROM t CROSS JOIN s
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, operation and purpose one-hot encoded; sorted categories, null last."""
    trans = unique_transactions(Tables(spark, data_dir).bank_trans)
    vocabs = fit_vocabularies(trans, list(CATEGORY_COLUMNS))
    nulls = fit_null_presence(trans, list(CATEGORY_COLUMNS))
    return trans.select("trans_id", category_one_hot(vocabs, nulls).alias("onehot"))


# Type, operation and purpose one-hot encoded over each column's sorted distinct values, with a
# null category last for a column that holds nulls.
ONE_HOT_ENCODE_SQL = """
WITH t AS (SELECT DISTINCT ON (trans_id) trans_id, trans_type, operation, k_symbol FROM bank_trans),
v AS (SELECT list_sort(list(DISTINCT trans_type) FILTER (WHERE trans_type IS NOT NULL)) AS vt,
             bool_or(trans_type IS NULL) AS nt,
             list_sort(list(DISTINCT operation) FILTER (WHERE operation IS NOT NULL)) AS vo,
             bool_or(operation IS NULL) AS no_,
             list_sort(list(DISTINCT k_symbol) FILTER (WHERE k_symbol IS NOT NULL)) AS vk,
             bool_or(k_symbol IS NULL) AS nk
      FROM t)
SELECT trans_id, list_concat(
  list_transform(vt, lambda c: CASE WHEN trans_type = c THEN 1.0 ELSE 0.0 END),
  CASE WHEN nt THEN [CASE WHEN trans_type IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
  list_transform(vo, lambda c: CASE WHEN operation = c THEN 1.0 ELSE 0.0 END),
  CASE WHEN no_ THEN [CASE WHEN operation IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END,
  list_transform(vk, lambda c: CASE WHEN k_symbol = c THEN 1.0 ELSE 0.0 END),
  CASE WHEN nk THEN [CASE WHEN k_symbol IS NULL THEN 1.0 ELSE 0.0 END] ELSE [] END) AS onehot
FROM t CROSS JOIN v
"""


def shared_account_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (transaction, loan) pair on the same account, whatever the dates."""
    t = Tables(spark, data_dir)
    trans = unique_transactions(t.bank_trans).select("trans_id", "account_id", "trans_date")
    return account_pairs(trans, t.loans, before_grant=False).select("trans_id", "loan_id", "account_id")


SHARED_ACCOUNT_EDGES_SQL = """
SELECT t.trans_id, l.loan_id, t.account_id
FROM (SELECT DISTINCT trans_id, account_id FROM bank_trans) t JOIN loans l ON t.account_id = l.account_id
"""


def point_in_time_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan linked to its account's transactions dated strictly before the grant."""
    t = Tables(spark, data_dir)
    trans = unique_transactions(t.bank_trans).select("trans_id", "account_id", "trans_date")
    pairs = account_pairs(trans, t.loans, before_grant=True)
    return pairs.select("trans_id", "loan_id",
                        F.datediff(F.col("granted_on"), F.col("trans_date")).cast("long").alias("days_before"))


POINT_IN_TIME_EDGES_SQL = """
SELECT t.trans_id, l.loan_id, CAST(l.granted_on - t.trans_date AS BIGINT) AS days_before
FROM (SELECT DISTINCT trans_id, account_id, trans_date FROM bank_trans) t
JOIN loans l ON t.account_id = l.account_id
WHERE t.trans_date < l.granted_on
"""


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transaction rows (repeats included) numbered 0..n-1."""
    trans = Tables(spark, data_dir).bank_trans
    numbered = number_rows(trans, "row_id", [row_key(*[F.col(c) for c in trans.columns])])
    return numbered.select("row_id", "trans_id", "account_id")


def key_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account keys numbered densely from 0, with their row counts."""
    counts = Tables(spark, data_dir).bank_trans.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    mapped = number_rows(counts, "position", [row_key(F.col("account_id")), F.col("account_id")])
    return mapped.select("account_id", "position", "rows")


def shuffled_batches(spark: SparkSession, data_dir: str, batch_size: int = 32, seed: int = 0,
                     epoch: int = 0, shuffle: bool = True) -> DataFrame:
    """Train loans shuffled by seed and epoch and cut into batches of ``batch_size``."""
    loans = labelled_loans(Tables(spark, data_dir).loans).where(F.col("split") == "train").select("loan_id")
    return fixed_batches(loans, "loan_id", batch_size, seed, epoch, shuffle).select(
        "loan_id", "batch_id", "position")


def loan_node_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan and transaction node rows with features, label and split; writes the node,
    edge and split id tables."""
    out = write_loan_graph(spark, loan_graph_tables(Tables(spark, data_dir)))
    loans = out["loan"].select(F.lit("loan").alias("node_type"), F.col("loan_id").alias("source_id"),
                               "node_id", "x", "y", "split")
    trans = out["trans"].select(F.lit("trans").alias("node_type"), F.col("trans_id").alias("source_id"),
                                "node_id", "x", "y", F.lit(None).cast("string").alias("split"))
    return loans.unionByName(trans)


def loan_graph_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan graph named by its spec: node tables, the edge table and seed id tables.

    Returns the edges with both node ids and the source keys.
    """
    from relgraph.plans.graphs import LOAN_SPEC, build_graph
    graph = build_graph(spark, LOAN_SPEC, data_dir, export=True)
    return graph.edges["assigned_to"]
