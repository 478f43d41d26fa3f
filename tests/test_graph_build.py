"""Graph builds shuffle narrow rows, and drop copies of transactions once."""

from pyspark.sql import functions as F

from relgraph.functions.hashing import row_key
from relgraph.operators.graph import number_nodes
from relgraph.operators.ids import number_keys, number_rows
from relgraph.plans import graphs
from relgraph.plans.loans import loan_graph_tables
from relgraph.sources.tables import Tables


def test_derived_columns_leave_node_ids_as_they_are(spark):
    rows = spark.range(200).select((F.col("id") % 70).alias("a"), F.col("id").cast("string").alias("b"))
    vector = F.array(F.col("a") * 0.5, F.lit(1.0))
    whole = number_nodes(rows.withColumn("x", vector)).select("id", "a", "b", "x")
    apart = number_nodes(rows, derived={"x": vector}).select("id", "a", "b", "x")
    assert sorted(whole.collect()) == sorted(apart.collect())


def test_copies_of_transactions_are_dropped_once(spark, small_dir):
    plan = loan_graph_tables(Tables(spark, small_dir))["trans"]._jdf.queryExecution().optimizedPlan().toString()
    assert "first(" not in plan


def test_transactions_are_shuffled_whole_once(spark):
    """Made-up rows: ids are those of a numbering of all rows without copies, and only bucket sizes are shuffled after the write."""
    rows = spark.range(300).select((F.col("id") % 90).alias("key"), (F.col("id") % 90 * 2).alias("value"))
    numbered = number_keys(rows, "key", "at", "numbered_test_rows")
    plain = number_rows(rows.distinct(), "at", [row_key(F.col("key")), F.col("key")])
    assert sorted(numbered.collect()) == sorted(plain.select("key", "value", "at").collect())
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" not in plan and "value" not in "".join(x for x in plan.splitlines() if "Window" in x)


def test_events_are_written_without_their_vectors(spark, small_dir):
    context = graphs._Context(spark, small_dir)
    assert "features" not in graphs._toy_events(context).columns
    assert len(graphs._toy_event("drug")(context).first()["x"]) == 28


def test_loans_meet_their_transactions_vectors_once(spark, tmp_path):
    """Readers of the neighbour rows scan a table; none joins the edges with all transactions again."""
    from datetime import date

    from relgraph.plans.scoring import loan_inputs
    from relgraph.sources.tables import SCHEMAS

    tables = {"loans": [(1, 10, date(2020, 1, 1), 100.0, 12, 9.0, "A"), (2, 20, date(2020, 1, 1), 50.0, 24, 3.0, "C")],
              "bank_trans": [(i, 10 * (i % 3), date(2019 + i % 2, 6, 1), "in", None, 5.0 * i, 7.0, None) for i in range(12)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = loan_inputs(spark, str(tmp_path))[1]["trans"]
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.graph_id for r in rows.collect()) == [1, 1, 2, 2]
