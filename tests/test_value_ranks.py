"""Ranks of sorted values, and letter marks for the toy classifier, on small rows made up for these tests."""

from pyspark.sql import functions as F

from relgraph.operators.ids import rank_values
from relgraph.plans.toy import letter_vector, with_ordered_letter


def test_ranks_follow_code_points_with_null_last(spark):
    rows = [(v,) for v in ["b", "B", " b", "é", "😀", "￮", None, "b", None, ""]]
    found = {r.name: r.code for r in rank_values(spark.createDataFrame(rows, "name string"), "name").collect()}
    order = sorted({v for v, in rows if v is not None})
    assert found == {**{v: i for i, v in enumerate(order)}, None: len(order)}


def test_ranks_of_many_values(spark):
    values = spark.range(200_000).select(F.format_string("v%06d", "id").alias("name"))
    ranked = rank_values(values, "name")
    assert ranked.where(F.substring("name", 2, 6).cast("long") == F.col("code")).count() == 200_000 == ranked.count()


def test_ranks_of_an_empty_table(spark):
    assert rank_values(spark.createDataFrame([], "name string"), "name").collect() == []


def test_ordered_letter_marks(spark):
    rows = spark.createDataFrame([("a",), ("c",), ("z",), ("é",), (None,)], "letter string")
    x = F.concat(letter_vector(F.col("letter")), F.array(F.lit(0.5)))
    found = {r.letter: r.x for r in rows.select("letter", with_ordered_letter(x).alias("x")).collect()}
    assert {k: (len(v), sum(v[28:])) for k, v in found.items()} == {"a": (54, 1), "c": (54, 3), "z": (54, 26), "é": (54, 0), None: (54, 0)}
    assert found["c"][28:32] == [1, 1, 1, 0]
