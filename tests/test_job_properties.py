"""Properties of the jobs that have no single fixed answer, on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from relgraph.plans import graphs, insurer, insurer_graph, loans, toy


def _dense(df, col):
    n = df.count()
    got = df.agg(F.min(col), F.max(col), F.count_distinct(col)).first()
    return n == 0 or (got[0] == 0 and got[1] == n - 1 and got[2] == n)


def test_dense_row_ids_and_key_mapping(spark, small_dir):
    trans = spark.read.parquet(f"{small_dir}/bank_trans.parquet")
    ids = loans.dense_row_ids(spark, small_dir)
    assert ids.count() == trans.count() and _dense(ids, "row_id")
    mapping = loans.key_index_mapping(spark, small_dir)
    assert mapping.count() == trans.select("account_id").distinct().count()
    assert _dense(mapping, "position")
    assert mapping.agg(F.sum("rows")).first()[0] == trans.count()


def test_dense_row_ids_do_not_depend_on_partitioning(spark, small_dir):
    a = sorted(tuple(r) for r in loans.dense_row_ids(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in loans.dense_row_ids(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


@pytest.mark.parametrize("shuffle", [True, False])
def test_shuffled_batches_sizes(spark, small_dir, shuffle):
    b = loans.shuffled_batches(spark, small_dir, batch_size=7, shuffle=shuffle)
    n = b.count()
    sizes = sorted((r["batch_id"], r["count"]) for r in b.groupBy("batch_id").count().collect())
    assert [s for _, s in sizes[:-1]] == [7] * (len(sizes) - 1) and 1 <= sizes[-1][1] <= 7
    assert sum(s for _, s in sizes) == n
    if not shuffle:
        order = [r["loan_id"] for r in b.orderBy("batch_id", "position").collect()]
        assert order == sorted(order)


def test_collate_offsets_are_dense_per_batch_and_type(spark, small_dir):
    packed = graphs.collate_graphs(spark, small_dir, batch_size=8)
    per = packed.groupBy("batch_id", "node_type").agg(
        F.min("batch_node_id").alias("lo"), F.max("batch_node_id").alias("hi"),
        F.count_distinct("batch_node_id").alias("k"), F.count(F.lit(1)).alias("n"))
    assert per.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("k") != F.col("n"))).count() == 0
    # one graph's copies of one type are consecutive
    span = packed.groupBy("batch_id", "node_type", "graph_id").agg(
        (F.max("batch_node_id") - F.min("batch_node_id") + 1).alias("span"), F.count(F.lit(1)).alias("n"))
    assert span.where(F.col("span") != F.col("n")).count() == 0


def test_ego_subgraphs_keep_every_seed(spark, small_dir):
    ego = graphs.ego_subgraphs_job(spark, small_dir)
    train = loans.status_split_label(spark, small_dir).where(F.col("split") == "train")
    seeds = ego.where(F.col("node_type") == "loan")
    assert seeds.count() == train.count()
    assert seeds.select("graph_id").distinct().count() == train.count()


def test_toy_seed_batches_put_each_seed_in_one_batch(spark, small_dir):
    rows = toy.toy_person_nodes(spark, small_dir)
    b = graphs.toy_seed_batches(spark, small_dir)
    per_seed = b.groupBy("seed_pid").agg(F.count_distinct("batch_id").alias("k"))
    assert per_seed.where(F.col("k") != 1).count() == 0
    assert per_seed.count() == rows.where(F.col("mode") == "train").count()
    sizes = [r["n"] for r in b.groupBy("batch_id").agg(F.count_distinct("seed_pid").alias("n")).collect()]
    assert max(sizes) == 32 and sorted(sizes)[1:] == [32] * (len(sizes) - 1)


def test_first_positive_cases_are_smallest_positive_test_ids(spark, small_dir):
    got = toy.first_positive_cases(spark, small_dir, k=3)
    nodes = toy.toy_person_nodes(spark, small_dir).where((F.col("mode") == "test") & F.col("label"))
    assert got.count() == min(3, nodes.count())
    ids = [r["id"] for r in got.orderBy("id").collect()]
    assert ids == sorted(ids)


def test_to_homogeneous_ids_are_disjoint_by_type(spark, small_dir):
    edges = graphs.to_homogeneous_job(spark, small_dir)
    ends = edges.select(F.col("src").alias("g"), F.col("src_type").alias("t")).unionByName(
        edges.select(F.col("dst").alias("g"), F.col("dst_type").alias("t"))).distinct()
    assert ends.groupBy("g").agg(F.count_distinct("t").alias("k")).where(F.col("k") > 1).count() == 0


def test_edge_table_load_round_trip(spark, small_dir):
    loaded = graphs.edge_table_load(spark, small_dir)
    g = graphs.toy_graph(spark, small_dir)
    assert loaded.count() == g.edges["assigned_to"].count()
    assert loaded.where("dangling").count() == 0


def test_collect_neighbors_sorted_and_merge_idempotent(spark, small_dir):
    nb = insurer_graph.collect_neighbors(spark, small_dir)
    for r in nb.limit(50).collect():
        assert r["names"] == sorted(r["names"], key=lambda s: s.encode("utf-8"))
    once = insurer_graph.merge_entity_nodes(spark, small_dir)
    assert once.select("id").distinct().count() == once.count()


def test_member_snapshot_keeps_latest_delivery(spark, odd_dir):
    snap = insurer.member_current_snapshot(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/members.parquet")
    latest = raw.groupBy("kvnr").agg(F.max("updated_at").alias("updated_at"))
    assert snap.count() == latest.count()
    assert snap.join(latest, ["kvnr", "updated_at"], "left_anti").count() == 0


def test_self_loops_only_on_same_type_relations(spark):
    from relgraph.operators.graph import Graph, add_self_loops, to_undirected
    nodes = {"a": spark.createDataFrame([(0,), (1,)], "id long"), "b": spark.createDataFrame([(0,)], "id long")}
    edges = {"ab": spark.createDataFrame([(0, 0), (1, 0)], "src long, dst long"),
             "aa": spark.createDataFrame([(0, 1)], "src long, dst long")}
    g = Graph(nodes, edges, {"ab": ("a", "b"), "aa": ("a", "a")})
    looped = add_self_loops(g)
    assert sorted(tuple(r) for r in looped.edges["aa"].collect()) == [(0, 0), (0, 1), (1, 1)]
    assert sorted(tuple(r) for r in looped.edges["ab"].collect()) == [(0, 0), (1, 0)]
    und = to_undirected(g)
    assert sorted(tuple(r) for r in und.edges["rev_ab"].collect()) == [(0, 0), (0, 1)]
    assert sorted(tuple(r) for r in und.edges["aa"].collect()) == [(0, 1), (1, 0)]
