"""Embedding operators against brute force, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relgraph.llm import embedding_duplicates, hamming_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def rows():
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(30, 16))
    vectors = [centres[i % 30] + rnd.normal(size=16) * (0.02 if i % 3 else 0.3) for i in range(600)]
    vectors[7] = vectors[5]
    out = [(i, [float(np.float32(x)) for x in v], i % 4 if i % 50 else None, "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], []]
    return out + [(1000 + 100 * i, v, 1, None) for i, v in enumerate(odd)]


def usable(rows):
    return [(i, np.array(v, float), label) for i, v, label, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]


def test_links_and_components(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 16)
    found = {r.id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.embedding_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    links, root = dict.fromkeys((r[0] for r in rows), 0), {r[0]: r[0] for r in rows}
    able = [x for x in usable(rows) if x[2] is not None]
    for n, (i, a, label) in enumerate(able):
        for j, b, other in able[n + 1:]:
            if label == other and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert sum(links.values()) > 100
    assert found == {i: (links[i], root[i], root[i] == i) for i in links}


def test_nearest_neighbours(spark, rows, monkeypatch):
    monkeypatch.setattr(hamming_neighbours, "BLOCK_ROWS", 200)
    found = hamming_neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    able, hits, total = usable(rows), 0, 0
    for query, vector, _ in (x for x in able if x[0] % 100 == 0):
        own = [r for r in found if r.query_id == query]
        apart = {i: float(np.linalg.norm(v - vector)) for i, v, _ in able if i != query}
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(abs(r.distance - apart[r.id]) < 1e-12 for r in own) and [r.distance for r in own] == sorted(r.distance for r in own)
        hits, total = hits + len({r.id for r in own} & set(sorted(apart, key=apart.get)[:10])), total + 10
    assert {r.query_id for r in found} == {x[0] for x in able if x[0] % 100 == 0}
    assert hits >= 0.9 * total


def test_few_and_no_rows(spark, rows):
    few = hamming_neighbours.nearest_neighbours(spark.createDataFrame(rows[:3], SCHEMA), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    none = spark.createDataFrame([], SCHEMA)
    assert hamming_neighbours.nearest_neighbours(none, F.lit(True)).count() == 0
    assert embedding_duplicates.embedding_components(none).count() == 0
