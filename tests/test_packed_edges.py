"""Edges of packed graphs, on small graphs made up for this test."""

from relgraph.operators.graph import collate, packed_edges
from relgraph.plans.graphs import collate_graphs


def test_edges_stay_within_their_graph(spark):
    nodes = spark.createDataFrame([(7, "loan", 7), (7, "trans", 1), (7, "trans", 2), (8, "loan", 8), (9, "loan", 9), (9, "trans", 2)],
                                  "graph_id long, node_type string, node_key long")
    batches = spark.createDataFrame([(7, 0, 1), (8, 0, 0), (9, 1, 0)], "graph_id long, batch_id long, position long")
    found = packed_edges(collate(nodes, batches), "loan").collect()
    assert sorted((r.batch_id, r.graph_index, r.src, r.dst) for r in found) == [(0, 1, 0, 1), (0, 1, 1, 1), (1, 0, 0, 0)]


def test_each_packed_node_has_one_number(spark, small_dir):
    packed = collate_graphs(spark, small_dir)
    assert packed.count() == packed.select("batch_id", "node_type", "batch_node_id").distinct().count() > 0
