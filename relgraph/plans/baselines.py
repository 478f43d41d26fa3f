"""Tabular and text baselines for the graph classifiers, on Spark MLlib.

- ``stump_baseline``: 100 boosted depth-one trees on the flat member features.
- ``tabular_model_selection``: several classifier families fitted on train, the best
  on validate predicts test.
- ``history_text_classifier``: the toy label from each person's event history text.

All fitting is distributed by MLlib; every split is reported under its own name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.plans.insurer import feature_columns, member_features
from relgraph.sources.storage import materialize, new_path, write_parquet
from relgraph.sources.tables import Tables

SPLITS = ("train", "validate", "test")
SEED = 0
MISSING = -1.0  # a missing feature (only the gender code can be missing) becomes -1, a code no member has


def split_accuracy(predictions: DataFrame, label: str = "label", predicted: str = "prediction",
                   split: str = "mode") -> DataFrame:
    """Rows, correct predictions and accuracy per split."""
    per = predictions.groupBy(F.col(split).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(predicted).cast("double") == F.col(label).cast("double")).alias("correct"))
    return per.select("split", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def majority_rate(rows: DataFrame, label: str = "label") -> float:
    """Share of the most frequent label (the accuracy of always guessing it)."""
    counts = [r["count"] for r in rows.groupBy(label).count().collect()]
    return max(counts) / sum(counts) if counts else 0.0


def member_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member features as an MLlib vector with a 0/1 label and the split; written once."""
    f = member_features(Tables(spark, data_dir))
    filled = F.transform(F.col("features"), lambda v: F.coalesce(v, F.lit(MISSING)))
    out = f.select("kvnr", "mode", array_to_vector(filled).alias("features"),
                   F.col("label").cast("double").alias("label"))
    return materialize(out, "member_training_table")


def stump_baseline(spark: SparkSession, data_dir: str, trees: int = 100, rate: float = 1.0) -> DataFrame:
    """Boosted depth-one trees fitted on train members; accuracy on each split."""
    rows = member_training_table(spark, data_dir)
    model = GBTClassifier(maxIter=trees, maxDepth=1, stepSize=rate, seed=SEED,
                          featuresCol="features", labelCol="label").fit(rows.where(F.col("mode") == "train"))
    return split_accuracy(model.transform(rows))


def _candidates() -> list[tuple[str, object]]:
    return [
        ("logistic_regression", LogisticRegression(maxIter=100, featuresCol="features", labelCol="label")),
        ("decision_tree", DecisionTreeClassifier(maxDepth=5, seed=SEED, featuresCol="features", labelCol="label")),
        ("random_forest", RandomForestClassifier(numTrees=50, maxDepth=6, seed=SEED, featuresCol="features",
                                                 labelCol="label")),
        ("gradient_boosted_trees", GBTClassifier(maxIter=50, maxDepth=3, seed=SEED, featuresCol="features",
                                                 labelCol="label")),
        ("linear_svm", LinearSVC(maxIter=100, featuresCol="features", labelCol="label")),
    ]


def select_model(rows: DataFrame, feature_cols: list[str]) -> tuple[str, object, list[tuple[str, float]]]:
    """Fit every candidate on train, score validate; the best validation accuracy wins
    (the first tried on ties). Returns its name, the fitted pipeline and all scores."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="error")
    train = rows.where(F.col("mode") == "train")
    validate = rows.where(F.col("mode") == "validate")
    best, scores = None, []
    for name, estimator in _candidates():
        fitted = Pipeline(stages=[assembler, estimator]).fit(train)
        acc = split_accuracy(fitted.transform(validate)).first()
        value = acc["accuracy"] if acc else 0.0
        scores.append((name, value))
        if best is None or value > best[2]:
            best = (name, fitted, value)
    return best[0], best[1], scores


def tabular_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of several classifier families (by validation accuracy) predicts test members."""
    cols = feature_columns(member_features(Tables(spark, data_dir)))
    feature_cols = [c for c in cols.columns if c.startswith("feature_")]
    cols = cols.fillna(MISSING, subset=feature_cols)
    cols = materialize(cols.withColumn("label", F.col("label").cast("double")), "member_feature_columns")
    name, model, scores = select_model(cols, feature_cols)
    write_parquet(spark.createDataFrame(scores, "model_name string, validate_accuracy double"),
                  new_path(spark, "tabular_model_scores"))
    test = model.transform(cols.where(F.col("mode") == "test"))
    return test.select("kvnr", (F.col("label") == 1.0).alias("label"), (F.col("prediction") == 1.0).alias("predicted"),
                       F.lit(name).alias("model_name"))


def text_pipeline(reg: float, vocabulary: int) -> Pipeline:
    """White-space tokens, each marked present or absent, then a logistic regression. ``vocabulary``: how
    many distinct tokens there are at most."""
    tokens = RegexTokenizer(inputCol="history", outputCol="tokens", pattern="\\s+", toLowercase=False)
    present = CountVectorizer(inputCol="tokens", outputCol="features", binary=True, vocabSize=vocabulary)
    model = LogisticRegression(maxIter=200, regParam=reg, featuresCol="features", labelCol="label_d")
    return Pipeline(stages=[tokens, present, model])


def history_text_classifier(spark: SparkSession, data_dir: str,
                            regs: tuple[float, ...] = (0.0, 0.01, 0.1)) -> DataFrame:
    """Label of each test person predicted from the history text alone.

    The regularisation is tuned on validate; accuracy on validate and test is written
    beside the majority-class rate of test.
    """
    from relgraph.plans.toy import history_table
    hist = materialize(history_table(Tables(spark, data_dir)), "toy_history_for_text")
    hist = hist.withColumn("label_d", F.col("label").cast("double"))
    train = hist.where(F.col("mode") == "train")
    validate = hist.where(F.col("mode") == "validate")
    vocabulary = max(train.select(F.explode(F.split("history", "\\s+"))).distinct().count(), 1)
    best = None
    for reg in regs:
        fitted = text_pipeline(reg, vocabulary).fit(train)
        acc = split_accuracy(fitted.transform(validate), label="label_d").first()
        value = acc["accuracy"] if acc else 0.0
        if best is None or value > best[1]:
            best = (fitted, value, reg)
    model = best[0]
    scored = model.transform(hist.where(F.col("mode").isin("validate", "test")))
    report = split_accuracy(scored, label="label_d").withColumn(
        "majority_rate", F.lit(majority_rate(hist.where(F.col("mode") == "test")))).withColumn(
        "reg_param", F.lit(best[2]))
    write_parquet(report, new_path(spark, "history_text_accuracy"))
    test = scored.where(F.col("mode") == "test")
    return test.select("pid", "label", F.col("prediction").cast("long").alias("predicted"),
                       vector_to_array(F.col("probability"))[1].alias("prob_1"))
