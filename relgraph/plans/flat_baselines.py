"""Flat baselines: what a tabular model makes of events that are summed up per entity.

They stand beside the graph models, which see each event by itself.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.functions.text import ALPHABET, letter_index
from relgraph.plans.baselines import MISSING, SEED, majority_rate, split_accuracy
from relgraph.plans.insurer import member_features, stays_of_members
from relgraph.plans.loans import labelled_loans, unique_transactions
from relgraph.sources.storage import materialize, new_path, write_parquet
from relgraph.sources.tables import Tables

HISTORY = ["trans_count", "credit_sum", "debit_sum", "withdrawal_sum", "balance_min", "balance_mean"]
TERMS = ["amount", "duration", "payments"]
STATISTICS = ["min_days", "max_days", "mean_days", "sum_days"]


def loan_histories(loans: DataFrame, trans: DataFrame) -> DataFrame:
    """Each loan with sums over its account's transactions dated before the grant.

    Loans and transactions are never paired. Transactions come down to one row for each account and day, and loans
    stand among these days; a running sum over the days before gives each loan its history. So the busiest account
    has as many rows as there are days, and partial sums are made before the shuffle.
    """
    amount = lambda kind: F.sum(F.when(F.col("trans_type") == kind, F.col("amount")).otherwise(0.0))
    days = (unique_transactions(trans.join(loans.select("account_id").distinct(), "account_id", "left_semi"))
            .groupBy("account_id", F.unix_date("trans_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("trans_count"), amount("credit").alias("credit_sum"), amount("debit").alias("debit_sum"),
                 amount("cash withdrawal").alias("withdrawal_sum"), F.min("balance").alias("balance_min"), F.sum("balance").alias("balance_sum")))
    among = loans.select("account_id", F.unix_date("granted_on").alias("day"), F.struct(*loans.columns).alias("loan"))
    before = Window.partitionBy("account_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c)
    both = days.unionByName(among, allowMissingColumns=True).select(
        "loan", total("trans_count"), total("credit_sum"), total("debit_sum"), total("withdrawal_sum"),
        F.min("balance_min").over(before).alias("balance_min"), F.sum("balance_sum").over(before).alias("balance_sum"))
    mean = F.when(F.col("trans_count") > 0, F.col("balance_sum") / F.col("trans_count"))
    return both.where("loan is not null").withColumn("balance_mean", mean).select("loan.*", *HISTORY)


def loan_flat_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score running loans by a tabular model of their account's history, learned on finished loans. Its accuracy is written
    beside that of always guessing the most frequent label."""
    t = Tables(spark, data_dir)
    rows = labelled_loans(loan_histories(t.loans, t.bank_trans)).withColumn("label", F.col("label").cast("long"))
    inputs = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in HISTORY + TERMS])  # without history the count says so
    rows = materialize(rows.withColumn("features", array_to_vector(inputs)), "loan_histories")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.2, seed=SEED).fit(train)
        scored = model.transform(test).select("loan_id", F.col("prediction").cast("long").alias("predicted"), vector_to_array("probability")[1].alias("prob_1"))
    else:  # there is nothing to tell apart
        rate = F.lit(train.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0])
        scored = test.select("loan_id", rate.cast("long").alias("predicted"), rate.alias("prob_1"))
    scored = materialize(scored, "loan_flat_scores")
    accuracy = split_accuracy(test.join(scored, "loan_id"), predicted="predicted", split="split")
    write_parquet(accuracy.withColumn("majority_rate", F.lit(majority_rate(test))), new_path(spark, "loan_flat_accuracy"))
    return rows.join(scored, "loan_id", "left").select("loan_id", "split", "label", *HISTORY, "predicted", "prob_1")


# Each loan's history, by pairing it with all transactions of its account; without the model's columns.
LOAN_HISTORIES_SQL = """
WITH t AS (SELECT DISTINCT ON (trans_id) * FROM bank_trans)
SELECT loan_id, count(trans_id) AS trans_count,
       coalesce(sum(t.amount) FILTER (trans_type = 'credit'), 0) AS credit_sum,
       coalesce(sum(t.amount) FILTER (trans_type = 'debit'), 0) AS debit_sum,
       coalesce(sum(t.amount) FILTER (trans_type = 'cash withdrawal'), 0) AS withdrawal_sum,
       min(balance) AS balance_min, avg(balance) AS balance_mean
FROM loans l LEFT JOIN t ON t.account_id = l.account_id AND t.trans_date < l.granted_on
GROUP BY loan_id
"""


def letter_ages(stays: DataFrame) -> DataFrame:
    """For each member with stays, the smallest, largest, mean and summed age in days at its stays of each letter a to z.

    One grouping by member and letter makes all four; the second one only puts a member's letters, at most 26, in a row.
    """
    place = letter_index(F.col("letter"))
    days = F.col("stay_days").cast("double")
    each = stays.where(place >= 0).groupBy("kvnr", place.alias("place")).agg(*[f(days).alias(c) for f, c in zip((F.min, F.max, F.avg, F.sum), STATISTICS)])
    found = each.groupBy("kvnr").agg(F.map_from_entries(F.collect_list(F.struct("place", F.struct(*STATISTICS)))).alias("found"))
    letters = F.sequence(F.lit(0), F.lit(len(ALPHABET) - 1))
    by_letter = found.select("kvnr", F.transform(letters, lambda i: F.try_element_at("found", i)).alias("each"))
    return by_letter.select("kvnr", *[F.transform(F.col("each")[c], lambda v: F.coalesce(v, F.lit(0.0))).alias(c) for c in STATISTICS])


def stay_age_baseline(spark: SparkSession, data_dir: str, trees: int = 100, rate: float = 1.0) -> DataFrame:
    """Boosted depth-one trees on the flat member features and the ages at stays of each letter. Accuracy on each split is
    written beside that of the same trees on the flat features alone and the rate of the most frequent label."""
    t = Tables(spark, data_dir)
    ages = letter_ages(stays_of_members(t.hospital_stays, t.members.groupBy("kvnr").agg(F.max_by("birth_date", "updated_at").alias("birth_date"))))
    none = F.array_repeat(F.lit(0.0), len(ALPHABET))
    rows = member_features(t).join(ages, "kvnr", "left").select(
        "kvnr", "mode", *[F.coalesce(c, none).alias(c) for c in STATISTICS], F.col("label").cast("long").alias("label"),
        F.transform("features", lambda v: F.coalesce(v, F.lit(MISSING))).alias("plain"))
    rows = rows.withColumn("plain", array_to_vector("plain")).withColumn("all", array_to_vector(F.concat(vector_to_array("plain"), *STATISTICS)))
    rows = materialize(rows, "member_stay_ages")
    train, report = rows.where("mode = 'train'"), None
    for name in ("plain", "all"):
        model = GBTClassifier(maxIter=trees, maxDepth=1, stepSize=rate, seed=SEED, featuresCol=name).fit(train)
        scored = model.transform(rows)
        accuracy = split_accuracy(scored).select("split", "rows", F.col("accuracy").alias(f"{name}_accuracy"))
        report = accuracy if report is None else report.join(accuracy, ["split", "rows"])
    rates = rows.groupBy(F.col("mode").alias("split")).agg(F.avg("label").alias("ones")).select("split", F.greatest("ones", 1 - F.col("ones")).alias("majority_rate"))
    write_parquet(report.join(rates, "split"), new_path(spark, "stay_age_accuracy"))
    return scored.select("kvnr", "mode", *STATISTICS, "label", F.col("prediction").cast("long").alias("predicted"))


# Ages at stays by letter for members that have any; positions follow the alphabet.
LETTER_AGES_SQL = """
WITH birth AS (SELECT kvnr, arg_max(birth_date, updated_at) AS birth_date FROM members GROUP BY kvnr),
s AS (SELECT kvnr, lower(substring(regexp_replace(icd, '^\\s+|\\s+$', '', 'g'), 1, 1)) AS letter,
             floor((epoch_us(admitted_at) - epoch_us(birth_date)) / 86400000000.0) AS days
      FROM hospital_stays JOIN birth USING (kvnr))
SELECT kvnr, letter, min(days), max(days), avg(days), sum(days) FROM s WHERE letter BETWEEN 'a' AND 'z' AND ascii(letter) < 128 GROUP BY kvnr, letter
"""
