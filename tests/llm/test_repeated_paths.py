"""Removal of repeated word passages against brute force over texts made up for these tests."""

import random
import re

import pytest

from relgraph.llm import repeated_paths


def plainly(texts, k):
    """Words, removed words and the rest of each text, by a look at every window."""
    seen, out = set(), {}
    for key, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - k + 1):
            window = tuple(words[i:i + k])
            if window in seen:
                gone.update(range(i, i + k))
            seen.add(window)
        out[key] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def made_up(k):
    rnd = random.Random(k)
    words = ["the", "Of", "haus", "élan", "x1", "a", "don't", "λόγος", "日本"]
    text = lambda n: " ".join(rnd.choice(words) + str(rnd.randint(0, 30)) for _ in range(n))
    footer, passage = text(40), text(70)
    texts = [text(rnd.randint(0, 80)) for _ in range(60)]
    texts += [t + "\n" + footer for t in texts[:30]] + [text(9) + " " + passage[:rnd.randint(200, 400)] + "  " + text(5) for _ in range(20)]
    texts += texts[:10] + [" ".join("edited" if rnd.random() < 0.04 else w for w in t.split()) for t in texts[40:60]]
    return texts + ["a " * 90, "a b " * 90, None, "", " \t\n", "one", passage + " " + passage, "x " + text(6000) + " " + footer]


@pytest.mark.parametrize("k", [20, 5, 12])
def test_removes_what_brute_force_removes(spark, k):
    texts = dict(enumerate(made_up(k)))
    df = spark.createDataFrame([(3 * i, t, "clash", i, i) for i, t in texts.items()], "doc_id long, text string, spans string, id int, n_words int")
    found = repeated_paths.remove_repeated_words(df.repartition(5), k=k)
    assert found.columns == ["doc_id", "text", "spans", "id", "n_words", "n_removed", "kept_words"]
    assert {r.doc_id // 3: (r.n_words, r.n_removed, r.kept_words) for r in found.collect()} == plainly(texts, k)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(7, text), (7, text), (None, text), (8, text + " end"), (9, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_words) for r in repeated_paths.remove_repeated_words(df).collect())
    assert found == [(0, 30, 0, text), (7, 30, 0, text), (7, 30, 0, text), (8, 31, 30, "end"), (9, 0, 0, "")]
    assert repeated_paths.remove_repeated_words(df.limit(0)).count() == 0
    assert [r.n_removed for r in repeated_paths.remove_repeated_words(df.where("doc_id = 9")).collect()] == [0]


def test_paths_end_where_walks_part(spark):
    """Two texts share 25 words in the middle of 65: six windows, one path or a few, never more than windows."""
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    df = spark.createDataFrame([(i, f"{line('a%d-' % i, 20)} {line('s', 25)} {line('b%d-' % i, 20)}") for i in range(2)], "doc_id long, text string")
    paths = repeated_paths.repeated_paths(df).groupBy("edge", "path", "size").count().where("count = 2").collect()
    assert sum(r["size"] for r in paths) == 6 and sorted(r["size"] for r in paths) == [1, 1, 4]
