"""Phrase mining against a plain count over small texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from relgraph.llm import collocations


def plainly(rows, max_words, least, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, max_words + 1):
                for i in range(len(found) - size + 1):
                    counts[lang, tuple(found[i:i + size])] += 1
    known = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inner = {(lang, phrase[i:i + size]) for (lang, phrase), a in known.items() for size in range(2, len(phrase))
             for i in range(len(phrase) - size + 1) if a >= counts[lang, phrase[i:i + size]]}
    out = {}
    for (lang, phrase), a in known.items():
        if (lang, phrase) not in inner:
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * words[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            out.setdefault(lang, []).append((" ".join(phrase), a, *parts[k], words[lang], score))
    return sorted((lang, i + 1, *row) for lang, found in out.items()
                  for i, row in enumerate(sorted(found, key=lambda x: (-x[5], -x[1], x[0].encode()))[:top]))


def odd_texts():
    rnd = random.Random(3)
    words = "the Of haus élan x1 a don't über New York city".split()
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", " "]
    rows = [("".join(rnd.choice(words) + rnd.choice(marks) for _ in range(rnd.randint(0, 60))), rnd.choice(["de", "en", None])) for _ in range(250)]
    return rows + [(None, "de"), ("", None), (" ", "en"), ("a a a a a a", "de"), ("x", "en"), ("New York city " * 3000, "fr")] * 2


@pytest.mark.parametrize("least, top", [(5, 50), (20, 1000)])
def test_phrases_are_those_of_a_plain_count(spark, least, top):
    rows = odd_texts()
    df = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, phrase string, count int").repartition(5)
    found = collocations.mine_collocations(df, least=least, top=top).collect()
    assert sorted(tuple(row) for row in found) == plainly(rows, 5, least, top)


def test_other_lengths_and_no_texts(spark):
    rows = odd_texts()
    df = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(tuple(row) for row in collocations.mine_collocations(df, max_words=2, least=9).collect()) == plainly(rows, 2, 9, 2000)
    assert collocations.mine_collocations(df.limit(0)).count() == 0


def test_counts_follow_the_text_where_fingerprints_collide():
    data = np.frombuffer(b"ab cd ab abc cd ", np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 13]), np.array([2, 5, 8, 12, 15])
    assert collocations.same_text(data, starts, ends, np.zeros(5, np.int64)).tolist() == [True, False, True, False, False]


def test_a_task_sends_each_phrase_once(monkeypatch):
    batch = pa.record_batch({"lang": ["de", "de", "en"], "phrase": ["a b", None, "a b"], "count": [1, 5, 2]})
    sent = [row for part in collocations.summed(iter([batch] * 40)) for row in part.to_pylist()]
    assert sorted((r["lang"], r["phrase"] or "", r["count"]) for r in sent) == [("de", "", 200), ("de", "a b", 40), ("en", "a b", 80)]
    monkeypatch.setattr(collocations, "HELD_PHRASES", 2)
    early = [row for part in collocations.summed(iter([batch] * 40)) for row in part.to_pylist()]
    assert len(early) > 3 and sum(r["count"] for r in early) == 320
