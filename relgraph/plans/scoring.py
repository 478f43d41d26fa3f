"""Neighbourhood layers and graph scoring with given weights, as Spark jobs.

The weights are the seeded initial weights of the models (``LAYER_SEED``), so
every result is reproducible and can be checked against a brute-force
computation. Loan graphs and toy graphs use the star model of
``relgraph.operators.star``; member graphs use the residual model of
``relgraph.operators.residual``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.models import star_sage, weights
from relgraph.models.numeric import rng_for
from relgraph.operators import residual
from relgraph.operators.ids import fixed_batches
from relgraph.operators.layers import (batch_statistics, classify, conv, cross_entropy, dense, leaky_relu_np, normalise,
                                       normalise_np, readout, running_statistics, vector_width)
from relgraph.operators.star import (combined_seed, neighbour_rows, relation_outputs, star_readout,
                                     star_scores)
from relgraph.sources.storage import materialize
from relgraph.sources.tables import Tables

LAYER_SEED = 7
HIDDEN = 32
MEMBER_HIDDEN = 27


# ---------------------------------------------------------------- inputs

def loan_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Seed loans (graph_id = loan_id, x, split, label) and their transaction neighbour rows. These are written once, as
    each reader would otherwise shuffle all transactions' vectors again to join them with the edges."""
    from relgraph.plans.graphs import loan_graph
    g = loan_graph(spark, data_dir)
    seeds = g.nodes["loan"].select(F.col("loan_id").alias("graph_id"), "x", "split",
                                   F.col("label").cast("long").alias("label"))
    return seeds, {"trans": materialize(neighbour_rows(g.edges["assigned_to"], g.nodes["trans"], "loan_id"), "loan_neighbours")}


def toy_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Seed persons (graph_id = pid, x, mode, label) and their diagnosis and drug neighbour rows."""
    from relgraph.plans.graphs import toy_graph
    g = toy_graph(spark, data_dir)
    seeds = g.nodes["person"].select(F.col("pid").alias("graph_id"), "x", "mode",
                                     F.col("label").cast("long").alias("label"), "id")
    return seeds, {"diagnosis": neighbour_rows(g.edges["assigned_to"], g.nodes["diagnosis"], "pid"),
                   "drug": neighbour_rows(g.edges["consumed_by"], g.nodes["drug"], "pid")}


def star_params(seeds: DataFrame, neighbours: dict[str, DataFrame], hidden: int = HIDDEN,
                seed: int = LAYER_SEED) -> dict[str, np.ndarray]:
    dims = {e: vector_width(rows) for e, rows in neighbours.items()}
    return star_sage.init_params(dims, vector_width(seeds), hidden=hidden, seed=seed)


def member_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Member nodes (graph_id = kvnr, x, label, mode) and diagnosis nodes (graph_id, local_id, x)."""
    from relgraph.plans.insurer_graph import subgraph_rows
    rows = materialize(subgraph_rows(spark, Tables(spark, data_dir), split=None), "member_subgraphs")
    members = rows.where(F.col("node_type") == "member").select(
        "graph_id", "x", F.col("label").cast("long").alias("label"), "mode")
    diagnoses = rows.where(F.col("node_type") == "diagnosis").select("graph_id", "local_id", "x")
    return members, diagnoses


def member_params(members: DataFrame, diagnoses: DataFrame, seed: int = LAYER_SEED) -> dict[str, np.ndarray]:
    return residual.init_params(vector_width(members), vector_width(diagnoses) or 27, MEMBER_HIDDEN, seed=seed)


# ---------------------------------------------------------------- loan layers

def sage_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean-aggregation layer (32 wide) on every loan from its earlier transactions."""
    seeds, neighbours = loan_inputs(spark, data_dir)
    params = star_params(seeds, neighbours)
    out = relation_outputs(seeds.select("graph_id", "x"), neighbours, params)
    return out.select(F.col("graph_id").alias("loan_id"), F.col("pre_trans").alias("h"))


def graph_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max per node type of each loan ego graph after one layer, merged by max."""
    seeds, neighbours = loan_inputs(spark, data_dir)
    params = star_params(seeds, neighbours)
    return star_readout(seeds.select("graph_id", "x"), neighbours, params, "loan")


def predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class scores, probabilities and the predicted class of every loan ego graph."""
    seeds, neighbours = loan_inputs(spark, data_dir)
    params = star_params(seeds, neighbours)
    return star_scores(seeds.select("graph_id", "x"), neighbours, params, "loan").select(
        "graph_id", "z", "probs", "predicted")


def score_sage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full one-layer model on every test loan graph."""
    seeds, neighbours = loan_inputs(spark, data_dir)
    params = star_params(seeds, neighbours)
    test = seeds.where(F.col("split") == "test").select("graph_id", "x")
    near = {e: rows.join(test.select("graph_id"), on="graph_id", how="left_semi") for e, rows in neighbours.items()}
    scored = star_scores(test, near, params, "loan")
    return scored.select(F.col("graph_id").alias("loan_id"), "z", "predicted")


def split_metrics(scored: DataFrame, split: str = "split") -> DataFrame:
    """Rows, mean cross-entropy, correct predictions and accuracy per split."""
    per = scored.groupBy(F.col(split).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(cross_entropy(F.col("z"), F.col("label"))).alias("loss"),
        F.count_if(F.col("predicted").cast("long") == F.col("label")).alias("correct"))
    return per.withColumn("accuracy", F.col("correct") / F.col("rows"))


def cross_entropy_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy of the one-layer loan model on train and test loans."""
    seeds, neighbours = loan_inputs(spark, data_dir)
    params = star_params(seeds, neighbours)
    labelled = seeds.where(F.col("split").isNotNull())
    scored = star_scores(labelled.select("graph_id", "x"), neighbours, params, "loan")
    scored = scored.join(labelled.select("graph_id", "split", "label"), on="graph_id", how="inner")
    return split_metrics(scored).select("split", "rows", "loss", "correct", "accuracy")


# ---------------------------------------------------------------- toy layers

def hetero_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: the element-wise max of its diagnosis-relation and drug-relation layer outputs."""
    seeds, neighbours = toy_inputs(spark, data_dir)
    params = star_params(seeds, neighbours)
    out = combined_seed(seeds.select("graph_id", "x"), neighbours, params)
    return out.select(F.col("graph_id").alias("pid"), "h")


# ---------------------------------------------------------------- member layers

def graph_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sum-aggregation layer (27 wide) on every member graph from its diagnosis nodes."""
    members, diagnoses = member_inputs(spark, data_dir)
    params = member_params(members, diagnoses)
    return conv(members.select("graph_id", "x"), diagnoses.select("graph_id", "x"), "graph_id",
                params["conv1.rev.lin_rel.weight"], params["conv1.rev.lin_root.weight"],
                params["conv1.rev.lin_rel.bias"], how="sum")


def batch_norm_params(width: int = MEMBER_HIDDEN, seed: int = LAYER_SEED) -> tuple[np.ndarray, np.ndarray]:
    rng = rng_for(seed, "batch_norm")
    return rng.uniform(0.5, 1.5, width), rng.uniform(-0.5, 0.5, width)


def batch_norm(spark: SparkSession, data_dir: str, batch_size: int = 32, seed: int = 0) -> DataFrame:
    """The layer outputs of all members, normalised: those of train members by the statistics of their batch of 32, all
    others as when scoring, by running statistics that the train batches left and that are stored."""
    members, diagnoses = member_inputs(spark, data_dir)
    params = member_params(members, diagnoses)
    h = materialize(conv(members.select("graph_id", "x", "mode"), diagnoses.select("graph_id", "x"), "graph_id",
                         params["conv1.rev.lin_rel.weight"], params["conv1.rev.lin_root.weight"],
                         params["conv1.rev.lin_rel.bias"], how="sum", out="h"), "member_layer_outputs")
    train = h.where(F.col("mode") == "train")
    batches = fixed_batches(train.select("graph_id"), "graph_id", batch_size, seed).select("graph_id", "batch_id")
    rows = train.join(batches, on="graph_id", how="inner").withColumnRenamed("h", "x")
    stats = materialize(batch_statistics(rows, ["batch_id"], MEMBER_HIDDEN), "batch_statistics")
    gamma, beta = batch_norm_params()
    trained = rows.join(stats, on="batch_id", how="inner").select(
        "graph_id", normalise(F.col("x"), F.col("mean"), F.col("var"), gamma, beta, MEMBER_HIDDEN).alias("y"))
    mean, var = running_statistics(stats, MEMBER_HIDDEN)
    stored = weights.load(spark, weights.save(spark, {"running_mean": mean, "running_var": var}, "running_statistics"))
    scored = h.where(F.col("mode") != "train").select("graph_id", dense(
        lambda x: normalise_np(x, stored["running_mean"], stored["running_var"], gamma, beta), F.col("h"), widths=[MEMBER_HIDDEN]).alias("y"))
    return trained.unionByName(scored)


def fit_member_statistics(members: DataFrame, diagnoses: DataFrame, params: dict[str, np.ndarray]
                          ) -> dict[str, np.ndarray]:
    """Running statistics per node type: mean and population variance of the first block's
    outputs over train graphs. Returns a copy of ``params`` holding them."""
    train = members.where(F.col("mode") == "train").select("graph_id", "x")
    diag = diagnoses.join(train.select("graph_id"), on="graph_id", how="left_semi")
    mh, dh = residual.conv_block(train, diag, params, 1)
    both = (mh.select(F.lit("member").alias("node_type"), F.col("h").alias("x"))
            .unionByName(dh.select(F.lit("diagnosis").alias("node_type"), F.col("h").alias("x"))))
    out = dict(params)
    for row in batch_statistics(both, ["node_type"], MEMBER_HIDDEN).collect():
        out[f"bn.{row['node_type']}.running_mean"] = np.asarray(row["mean"], dtype=float)
        out[f"bn.{row['node_type']}.running_var"] = np.asarray(row["var"], dtype=float)
    return out


def score_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test member graphs scored by the three-block residual model with stored statistics.

    The statistics are fitted on train graphs, stored with the weights as a named-tensor
    table and read back before scoring.
    """
    members, diagnoses = member_inputs(spark, data_dir)
    params = fit_member_statistics(members, diagnoses, member_params(members, diagnoses))
    params = weights.load(spark, weights.save(spark, params, "residual_weights"))
    test = members.where(F.col("mode") == "test").select("graph_id", "x")
    diag = diagnoses.join(test.select("graph_id"), on="graph_id", how="left_semi")
    scored = residual.residual_scores(test, diag, params)
    return scored.select(F.col("graph_id").alias("kvnr"), "z", "predicted")


def graph_conv_params(members: DataFrame, diagnoses: DataFrame, hidden: int = 32, classes: int = 2,
                      seed: int = LAYER_SEED) -> dict[str, np.ndarray]:
    """Seeded weights of the one-layer model; the head width follows the layer (3 * hidden)."""
    from relgraph.models.numeric import linear_init
    dm, dd = vector_width(members), vector_width(diagnoses) or 27
    p = {}
    p.update(linear_init(seed, "conv1.rev.lin_rel", hidden, dd))
    p["conv1.rev.lin_root.weight"] = linear_init(seed, "conv1.rev.lin_root", hidden, dm, bias=False)[
        "conv1.rev.lin_root.weight"]
    p.update(linear_init(seed, "conv1.fwd.lin_rel", hidden, dm))
    p["conv1.fwd.lin_root.weight"] = linear_init(seed, "conv1.fwd.lin_root", hidden, dd, bias=False)[
        "conv1.fwd.lin_root.weight"]
    p.update(linear_init(seed, "head", classes, 3 * hidden))
    return p


def score_graph_conv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test member graphs scored by the one-layer model: sum-aggregation layer (32 wide) on
    members and diagnoses, leaky ReLU, mean/min/max readout per node type merged by max,
    and a linear head."""
    members, diagnoses = member_inputs(spark, data_dir)
    params = graph_conv_params(members, diagnoses)
    test = members.where(F.col("mode") == "test").select("graph_id", "x")
    diag = diagnoses.join(test.select("graph_id"), on="graph_id", how="left_semi")
    mh, dh = residual.conv_block(test, diag, params, 1)
    nodes = (mh.select("graph_id", F.lit("member").alias("node_type"),
                       dense(leaky_relu_np, F.col("h"), widths=[32]).alias("h"))
             .unionByName(dh.select("graph_id", F.lit("diagnosis").alias("node_type"),
                                    dense(leaky_relu_np, F.col("h"), widths=[32]).alias("h"))))
    scored = classify(readout(nodes, ["member", "diagnosis"], 32), params["head.weight"], params["head.bias"])
    return scored.select(F.col("graph_id").alias("kvnr"), "z", "probs", "predicted")
