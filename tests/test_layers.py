"""The relational layers and scorers against brute-force NumPy on small graphs built here."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from relgraph.models.numeric import erf, gelu, leaky_relu
from relgraph.operators.layers import _matrix, batch_statistics, conv, cross_entropy, normalise, readout, running_statistics
from relgraph.plans import scoring


def _star_frames(spark, rng, n_seeds=5, dims=(("diagnosis", 3), ("drug", 2)), seed_dim=2):
    xs = rng.normal(size=(n_seeds, seed_dim))
    seeds = spark.createDataFrame([(f"g{i}", [float(v) for v in xs[i]]) for i in range(n_seeds)],
                                  "graph_id string, x array<double>")
    frames, events = {}, {}
    for e, d in dims:
        # graph 2 has no neighbours of any type; graph 0 is a hub
        seg = np.sort(np.concatenate([np.zeros(6, int), rng.choice([1, 3, 4], size=5)]))
        X = rng.normal(size=(len(seg), d))
        events[e] = (X, seg)
        frames[e] = spark.createDataFrame([(f"g{int(g)}", [float(v) for v in X[i]]) for i, g in enumerate(seg)],
                                          "graph_id string, x array<double>")
    return xs, seeds, frames, events


def test_sum_conv_and_readout_zero_fill(spark):
    targets = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "graph_id string, x array<double>")
    nb = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [3.0, None])], "graph_id string, x array<double>")
    wn, ws, b = np.array([[1.0, 1.0]]), np.array([[10.0]]), np.array([0.5])
    got = {r["graph_id"]: r["h"] for r in conv(targets, nb, "graph_id", wn, ws, b, how="sum").collect()}
    assert got == {"a": [1.0 + 2.0 + 3.0 + 0.5 + 10.0], "b": [0.5 + 20.0]}
    nodes = spark.createDataFrame([("a", "t", [1.0]), ("a", "u", [-3.0]), ("a", "u", [-1.0]), ("b", "t", [-2.0])],
                                  "graph_id string, node_type string, h array<double>")
    r = {row["graph_id"]: row["r"] for row in readout(nodes, ["t", "u"], 1).collect()}
    # graph a: t gives (1, 1, 1), u gives (-2, -3, -1); graph b has no u, so u gives zeros
    assert r == {"a": [1.0, 1.0, 1.0], "b": [0.0, 0.0, 0.0]}


def test_batch_norm_and_cross_entropy(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (0, [3.0, 0.0]), (1, [5.0, 7.0])], "batch_id int, x array<double>")
    stats = batch_statistics(rows, ["batch_id"], 2)
    out = rows.join(stats, "batch_id").select("batch_id", normalise(F.col("x"), F.col("mean"), F.col("var"),
                                                                    [2.0, 1.0], [0.5, 0.0], 2).alias("y"))
    got = sorted((r["batch_id"], tuple(round(v, 6) for v in r["y"])) for r in out.collect())
    s = 1.0 / np.sqrt(1.0 + 1e-5)
    assert got[0] == (0, (round(-2 * s + 0.5, 6), 0.0))
    assert got[1] == (0, (round(2 * s + 0.5, 6), 0.0))
    assert got[2] == (1, (0.5, 0.0))
    df = spark.createDataFrame([([1.0, 3.0], 1), ([2.0, 2.0], 0)], "z array<double>, label int")
    ce = [r[0] for r in df.select(cross_entropy(F.col("z"), F.col("label"))).collect()]
    assert ce[0] == pytest.approx(np.log(np.exp(1) + np.exp(3)) - 3)
    assert ce[1] == pytest.approx(np.log(2.0))


def _residual_numpy(params, xm, diags):
    """Brute-force three-block residual model on one member graph."""
    m, d = xm, diags
    for b in range(1, 4):
        k = f"conv{b}"
        mh = (params[f"{k}.rev.lin_rel.weight"] @ d.sum(axis=0) if len(d) else 0) + params[f"{k}.rev.lin_rel.bias"] \
            + params[f"{k}.rev.lin_root.weight"] @ m
        dh = np.array([params[f"{k}.fwd.lin_rel.weight"] @ m + params[f"{k}.fwd.lin_rel.bias"]
                       + params[f"{k}.fwd.lin_root.weight"] @ row for row in d]).reshape(len(d), 4)

        def fin(h, x, t):
            y = params[f"bn.{t}.weight"] * (h - params[f"bn.{t}.running_mean"]) / np.sqrt(
                params[f"bn.{t}.running_var"] + 1e-5) + params[f"bn.{t}.bias"]
            return x + leaky_relu(y)
        m = fin(mh, m, "member")
        d = np.array([fin(h, x, "diagnosis") for h, x in zip(dh, d)]).reshape(len(d), 4)
    parts = [np.concatenate([m, m, m])]
    parts.append(np.concatenate([d.mean(0), d.min(0), d.max(0)]) if len(d) else np.zeros(3 * len(m)))
    r = np.max(parts, axis=0)
    return params["head.weight"] @ r + params["head.bias"]


def test_gelu_is_exact():
    x = np.concatenate([np.linspace(-9, 9, 4001), [0.0, 1e-300]])
    assert np.abs(erf(x) - [math.erf(v) for v in x]).max() < 2e-15
    assert gelu(np.array([1.0]))[0] == pytest.approx(0.8413447460685429, abs=1e-15)


def test_vectors_become_matrices_with_zeros_where_values_are_missing():
    vectors = pa.array([[9.0], [1.0, None], None, [1.0, 2.0, 3.0], [], [float("nan"), 4.0]])
    assert _matrix(vectors[1:], 2).tolist() == [[1, 0], [0, 0], [1, 2], [0, 0], [0, 4]]


def test_running_statistics_follow_the_batches_in_turn(spark):
    batches = [([2.0, 0.0], [1.0, 4.0]), ([4.0, 1.0], [3.0, 0.0]), ([0.0, 5.0], [2.0, 2.0])]
    mean, var = np.zeros(2), np.ones(2)
    for own_mean, own_var in batches:
        mean, var = 0.7 * mean + 0.3 * np.array(own_mean), 0.7 * var + 0.3 * np.array(own_var)
    stats = spark.createDataFrame([(i, *b) for i, b in enumerate(batches)], "batch_id long, mean array<double>, var array<double>")
    assert np.allclose(running_statistics(stats, 2, 0.3), [mean, var])
    assert np.allclose(running_statistics(stats.limit(0), 2), [[0, 0], [1, 1]])


def test_every_member_is_normalised_by_its_batch_or_by_stored_statistics(spark, small_dir):
    found = {r["graph_id"]: np.array(r["y"]) for r in scoring.batch_norm(spark, small_dir).collect()}
    modes = {r["graph_id"]: r["mode"] for r in scoring.member_inputs(spark, small_dir)[0].collect()}
    assert found.keys() == modes.keys()
    gamma, beta = scoring.batch_norm_params()
    train = np.array([(found[k] - beta) / gamma for k, m in modes.items() if m == "train"])
    assert np.abs(train.mean(axis=0)).max() < 1e-9  # every batch has mean 0
    assert np.isfinite([found[k] for k, m in modes.items() if m != "train"]).all()


def test_score_graph_conv_matches_brute_force(spark, small_dir):
    members, diagnoses = scoring.member_inputs(spark, small_dir)
    params = scoring.graph_conv_params(members, diagnoses)
    got = {r["kvnr"]: r["z"] for r in scoring.score_graph_conv(spark, small_dir).collect()}
    test = {r["graph_id"]: np.nan_to_num(np.array(r["x"], dtype=float))
            for r in members.where("mode = 'test'").collect()}
    diags: dict = {}
    for r in diagnoses.collect():
        if r["graph_id"] in test:
            diags.setdefault(r["graph_id"], []).append(np.nan_to_num(np.array(r["x"], dtype=float)))
    assert set(got) == set(test)
    p = params
    for g, xm in test.items():
        d = np.array(diags.get(g, np.zeros((0, 27))))
        hm = leaky_relu((p["conv1.rev.lin_rel.weight"] @ d.sum(axis=0) if len(d) else 0)
                        + p["conv1.rev.lin_rel.bias"] + p["conv1.rev.lin_root.weight"] @ xm)
        parts = [np.concatenate([hm, hm, hm])]
        if len(d):
            hd = leaky_relu(xm @ p["conv1.fwd.lin_rel.weight"].T + p["conv1.fwd.lin_rel.bias"]
                            + d @ p["conv1.fwd.lin_root.weight"].T)
            parts.append(np.concatenate([hd.mean(0), hd.min(0), hd.max(0)]))
        else:
            parts.append(np.zeros(96))
        z = p["head.weight"] @ np.max(parts, axis=0) + p["head.bias"]
        assert np.allclose(got[g], z, atol=1e-9), g


@pytest.mark.parametrize("query", ["predict_classes", "cross_entropy_accuracy", "score_sage"])
def test_loans_gather_narrow_rows_before_their_readout(spark, small_dir, query):
    plan = getattr(scoring, query)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions [_graph" in plan
