"""Removal of repeated byte passages against brute force over texts made up for these tests."""

import random

import numpy as np
import pytest

from relgraph.llm import suffix_dedup


def plainly(texts, length):
    """What is left of each text, by a look at every string of ``length`` bytes."""
    seen, out = {}, {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i:i + length], key) < key:
                gone[i:i + length] = True
        out[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def made_up():
    """A footer in a third of all texts, one line repeated within and across texts, copies, and odd texts."""
    rnd = random.Random(2)
    words = ["the", "Of", "haus", "élan", "x1", "a", "don't", "λόγος"]
    text = lambda n: " ".join(rnd.choice(words) + str(rnd.randint(0, 9)) for _ in range(n))
    footer, line = text(60), "orantion hehely " * 12
    texts = [text(rnd.randint(0, 60)) for _ in range(90)]
    for i in range(0, 90, 3):
        texts[i] += "\n" + footer + text(i % 4)
    for i in range(0, 90, 7):
        texts[i] += line + text(2) + line * (i % 5)
    return texts + texts[:9] + ["a" * 400, "b" + "a" * 300, None, "", "é" * 80, text(3000) + footer]


@pytest.mark.parametrize("length", [50, 21, 150])
@pytest.mark.parametrize("parts", [1, 7])
def test_removes_what_brute_force_removes(spark, length, parts):
    texts = {5 * i: t for i, t in enumerate(made_up())}
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, spans string, id int").repartition(parts)
    rows = suffix_dedup.remove_repeats(df, length=length).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == plainly(texts, length)
    assert all(r.kept_text == bytes(r.kept).decode(errors="ignore") for r in rows)


def test_spans_of_a_row_are_joined_and_those_of_others_are_not():
    rows, starts, stops = np.array([1, 0, 0, 1, 0]), np.array([0, 5, 0, 2, 7]), np.array([4, 9, 5, 3, 8])
    assert [x.tolist() for x in suffix_dedup.merged_spans(rows, starts, stops)] == [[0, 1], [0, 0], [9, 4]]


def test_only_the_smallest_id_keeps_a_segment():
    holders = suffix_dedup.FirstHolders()
    later, sent = holders.split(np.array([7, 7, 3, 7], np.uint64), np.array([5, 9, 5, 5]))
    assert later.tolist() == [1] and sent.tolist() == [2, 0, 3]
    later, sent = holders.split(np.array([3, 7, 7, 8], np.uint64), np.array([5, 4, 6, 6]))
    assert later.tolist() == [2] and sent.tolist() == [1, 3]
