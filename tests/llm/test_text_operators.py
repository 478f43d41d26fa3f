"""Text operators against brute force on small rows made up for these tests, odd ones included."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from relgraph.llm import backtracking_bpe, language_fusion, license_scan, retrieval_packing, signature_tree, skip_chain_crf, suffix_dedup, token_records

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, id string, ids string"


def made_up_texts() -> list:
    """Words, passages shared between texts, exact and near copies, and odd texts."""
    rnd = random.Random(5)
    words = ["the", "Of", "haus", "élan", "x1", "a", "don't", "über", "λόγος"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rnd.choices(words, k=60))
    texts += [t + "\n" + passage for t in texts[:8]] + texts[10:14] + [t + " end" for t in texts[14:20]] + [passage * 40]
    return texts + [None, "", " ", "  \n\t ", "a", "a b", "A b", "<|endoftext|> tail  <|STARTOFTEXT|>", "日本語。 😀", "aaaaaaaaaa" * 20, "\0 zero"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "clash", None) for i, t in enumerate(made_up_texts())], SCHEMA).repartition(5).cache()


def test_encoder_and_decoder_agree_with_the_tokenizers_library(docs):
    library = Tokenizer.from_file(WORD_FILE)
    rows = backtracking_bpe.bpe_decode(backtracking_bpe.bpe_encode(docs, WORD_FILE), WORD_FILE).collect()
    assert len(rows) == len(made_up_texts())
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_records_give_back_all_ids_and_notice_damage(spark, docs, tmp_path):
    index = token_records.write_records(docs, str(tmp_path / "records"), WORD_FILE, end_id=1)
    back = {r.id: r for r in token_records.read_records(index, str(tmp_path / "records")).collect()}
    library = Tokenizer.from_file(WORD_FILE)
    for i, text in enumerate(made_up_texts()):
        assert np.frombuffer(back[3 * i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    file = tmp_path / "records" / back[0].file
    data = bytearray(file.read_bytes())
    data[back[0].offset + 13] ^= 1  # deliberately corrupted
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(index, str(tmp_path / "records")).collect()


def test_checksum_has_the_published_value():
    """CRC-32C of the digits 1 to 9 is E3069283, before masking."""
    crc = 0xE3069283
    masked = (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    assert token_records.masked_crc32c(np.frombuffer(b"123456789", np.uint8), np.array([9])).tolist() == [masked]


def test_packing_covers_each_id_once_without_gaps(docs):
    library = Tokenizer.from_file(BYTE_FILE)
    pieces = retrieval_packing.pack_documents(docs, BYTE_FILE, window=64).orderBy("id", "start").collect()
    ids = {}
    for p in pieces:
        assert p.start == len(ids.get(p.id, b"")) // 4 and len(p.ids) == 4 * p.length
        ids[p.id] = ids.get(p.id, b"") + p.ids
    for i, text in enumerate(made_up_texts()):
        assert np.frombuffer(ids[3 * i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) == 64 and sum(e < 64 for e in ends.values()) <= 1


def test_packing_puts_related_documents_together():
    docs = [np.array(x) for x in ([1, 2, 3, 4], [9, 8, 7, 6], [1, 2, 3, 5], [9, 8, 7, 5])]
    weigh = retrieval_packing.TermWeights(np.bincount(np.concatenate(docs)), 4, 4.0)
    pieces = retrieval_packing.fill_windows(docs, 8, weigh)
    assert [{d for d, _, _, s, _ in pieces if s == n} for n in (0, 1)] == [{0, 2}, {1, 3}]


def test_neighbours_come_in_the_order_of_their_scores():
    rnd = np.random.default_rng(4)
    docs = [rnd.zipf(1.6, rnd.integers(1, 60)) % 50 for _ in range(40)]
    held = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=50)
    mean = sum(map(len, docs)) / 40
    index = retrieval_packing.InvertedIndex(docs, retrieval_packing.TermWeights(held, 40, mean))
    for seed in docs[:10]:
        scores = []
        for d in docs:
            counts = {t: np.count_nonzero(d == t) for t in set(seed.tolist()) & set(d.tolist())}
            scores.append(sum(np.log(1 + (40 - held[t] + 0.5) / (held[t] + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(d) / mean))
                              for t, n in counts.items()))
        at = next(i for i, d in enumerate(docs) if d is seed)
        found = index.neighbours(at)
        assert len(found) == np.count_nonzero(scores)
        assert np.allclose(np.array(scores)[found], sorted(scores, reverse=True)[:len(found)])


def test_packing_finds_related_documents_anywhere_in_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", 2000)  # about 40 shards
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    common, topics = [word() for _ in range(200)], [[word() for _ in range(6)] for _ in range(60)]
    rows = [(i, " ".join(rnd.sample(common, 8) + rnd.sample(topics[i % 60], 5))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    topics_in = {}
    for p in retrieval_packing.pack_documents(docs, BYTE_FILE, window=256).select("id", "sequence_id").collect():
        topics_in.setdefault(p.sequence_id, []).append(p.id % 60)
    alike = [a == b for found in topics_in.values() for k, a in enumerate(found) for b in found[:k]]
    assert sum(alike) > 0.5 * len(alike)  # by chance, one pair in 60


def test_repeated_strings_are_removed_as_by_brute_force(docs):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(strings):
            gone[k:k + 50] |= string in seen
        seen.update(strings)
        row = found[3 * i]
        assert bytes(row.kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (row.n_bytes, row.n_removed) == (len(data), gone.sum())
        assert row.n_spans == np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)


@pytest.mark.parametrize("batch", [3, 1 << 20])
def test_induced_order_and_shared_lengths(monkeypatch, batch):
    monkeypatch.setattr(suffix_dedup, "BATCH", batch)
    monkeypatch.setattr(suffix_dedup, "MEMORY_BYTES", 1 << 10)  # queues go to disk
    rnd = random.Random(batch)
    for _ in range(60):
        text = [rnd.choice([0, 1, 2, 2, 3]) for _ in range(rnd.randint(1, 60))] + [1, 0]
        rows = np.concatenate(list(suffix_dedup.suffix_order(np.array(text, np.uint8), 5)))
        heads = [(text[i:] + [0] * 5)[:5] for i in rows["at"]]
        assert sorted(rows["at"].tolist()) == list(range(len(text) - 1)) and heads == sorted(heads)
        for a, b, shared in zip(heads, heads[1:], rows["shared"][1:]):
            assert shared == next((k for k in range(5) if a[k] != b[k]), 5)


def test_near_copies_link_as_by_brute_force(docs):
    rows = {r.id: (r.n_shingles, r.component_id) for r in signature_tree.near_duplicate_components(docs).collect()}
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[3 * i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert rows == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_copies_in_blocks(spark, monkeypatch):
    """A group larger than a block is compared in pairs of blocks."""
    monkeypatch.setattr(signature_tree, "BLOCK_ROWS", 4)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(30)] + [(99, "something else altogether is said here")]
    found = signature_tree.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found if r.id < 30} == {0} and [r.component_id for r in found if r.id == 99] == [99]


def test_personal_data_by_pattern_and_by_repetition():
    """All addresses and numbers are made up."""
    text = "Call +49 301234567 or mail a.b@mail.example.com from 10.0.0.1, not 10.0.0.999. Later 301234567 again; card 4111 1111 1111 1111."
    base = skip_chain_crf.pattern_spans(text)
    assert [(skip_chain_crf.KINDS[k], text[a:b]) for k, a, b in base] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 301234567")]
    field = skip_chain_crf.SkipChainField.fit([f"ring +1 (555) 010-{i:04d} or write to user{i}@example.com, room {i} of 250" for i in range(200)])
    same, every = field.spans(text, 0.9)
    assert same == base and [text[a:b] for k, a, b in set(every) - set(base)] == ["301234567"]


def test_personal_data_repeated_many_times():
    """All addresses and numbers are made up."""
    field = skip_chain_crf.SkipChainField.fit([f"ring +1 (555) 010-{i:04d} or write to user{i}@example.com, room {i} of 250" for i in range(200)])
    for repeats in (3, 40):
        text = "first 301234567 then" + " call +49-301234567" + " or 301234567" * repeats + " in room 250"
        same, every = field.spans(text, 0.9)
        assert [text[a:b] for _, a, b in same] == ["+49-301234567"]
        assert [text[a:b] for _, a, b in sorted(set(every) - set(same))] == ["301234567"] * (repeats + 1)


@pytest.mark.parametrize("first, later", [
    ("+1 555 010 1234", "555 010 1234"), ("+1 555 010 1234", "(555) 010-1234"), ("+1 555 010 1234", "5550101234"),
    ("+49 301234567", "0301 234 567"), ("+49 301234567", "030 123 45 67")])
def test_personal_data_repeated_in_groups(first, later):
    """All addresses and numbers are made up."""
    field = skip_chain_crf.SkipChainField.fit([f"ring +1 (555) 010-{i:04d} or write to user{i}@example.com, room {i} of 250" for i in range(200)])
    text = f"In 2020 call {first}, later {later} or {later} from room 12 {later} 20 times, not 555 010 9999"
    same, every = field.spans(text, 0.9)
    assert [text[a:b] for _, a, b in same] == [first]
    assert [text[a:b] for _, a, b in sorted(set(every) - set(same))] == [later] * 3


def test_personal_data_of_odd_texts(spark, docs):
    field = skip_chain_crf.SkipChainField.fit([])
    rows = docs.select("text", skip_chain_crf.find_personal_data(field, docs.text).alias("f")).collect()
    assert all(r.f.redacted == r.text and r.f.base == [] for r in rows)


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES["mit"][0]
    changed = notice.replace("any person", "each and any person")
    rows = [(1, "Under the MIT License, or CC-BY-NC; under the mit license."), (2, "x " + changed), (3, None), (4, "under the mit"), (5, "")]
    spans = license_scan.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.label, r.first_word) for r in spans if r.phrase) == [(1, "cc-by-nc", 5), (1, "mit", 0), (1, "mit", 8)]
    assert [(r.id, r.label) for r in spans if not r.phrase] == [(2, "mit")]


def test_similar_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {"gpl-2": gnu.format("", "2"), "gpl-3": gnu.format("", "3"), "lgpl-2.1": gnu.format("Lesser ", "2.1"), "lgpl-3": gnu.format("Lesser ", "3"),
             "agpl-3": gnu.format("Affero ", "3"), "cc-by": work.format(""), "cc-by-nc": work.format("-NonCommercial"), "cc-by-sa": work.format("-ShareAlike"),
             "cc-by-nc-nd": work.format("-NonCommercial-NoDerivatives")}
    texts |= {f"{k} only": f"Licensed under the GNU General Public License version {k[-1]}." for k in ("gpl-2", "gpl-3")}
    spans = license_scan.license_spans(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.id, r.label) for r in spans) == sorted((k, k.split()[0]) for k in texts)


def test_language_from_text_declaration_and_host(spark):
    from pyspark.sql import functions as F

    english, german = "the house and the garden of this town are old ", "das haus und der garten dieser stadt sind alt und schön "
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de", f"{'a' if i % 2 else 'b'}.example.org") for i in range(60)]
    rows += [(100, german * 3, "en", "b.example.org"), (101, None, "en", None), (102, "", None, "a.example.org"), (103, "12 34 %%", "de", "x"), (104, "A.", "en", "a.example.org")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    found = {r.doc_id: r.language for r in language_fusion.identify_languages(df, "text", F.col("lang"), F.col("host")).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(60))
    assert (found[100], found[101], found[102], found[103], found[104]) == ("de", "und", "und", "und", "en")


def test_the_evidence_of_each_text_is_scored_once(spark, monkeypatch):
    """A second scoring in the same task also starts a second Python worker, which stays."""
    from pyspark.sql import functions as F

    plans, written = [], language_fusion.staged

    def staged(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(language_fusion, "staged", staged)
    rows = [(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de", "a.org") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    language_fusion.identify_languages(df, "text", F.col("lang"), F.col("host"))
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]


def test_every_declared_language_has_a_model(spark):
    """Languages of made-up words; the last ones are declared least often."""
    from pyspark.sql import functions as F

    rnd, rows = random.Random(3), []
    for k in range(70):
        words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        rows += [(100 * k + i, " ".join(rnd.choices(words, k=40)), None if i == 0 else f"x{k}") for i in range(5 if k < 60 else 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.language for r in language_fusion.identify_languages(df, "text", F.col("lang")).collect()}
    assert found == {i: f"x{i // 100}" for i, _, _ in rows}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert signature_tree.near_duplicate_components(none).count() == 0
    assert retrieval_packing.pack_documents(none, BYTE_FILE).count() == 0
    assert license_scan.license_spans(none).count() == 0
    assert backtracking_bpe.bpe_encode(none, WORD_FILE).count() == 0
    assert language_fusion.identify_languages(none).count() == 0


def test_workers_keep_no_larger_hash_tables_than_their_texts_need(monkeypatch):
    from relgraph.llm import arrays

    monkeypatch.setattr(arrays, "_powers", (np.ones(1, np.uint64), np.ones(1, np.uint64)))
    data = np.frombuffer(b"ab cd ab " * 50, np.uint8)
    first, second = arrays.span_hashes(data, np.array([0, 6]), np.array([2, 8]))
    assert first == second and len(arrays._powers[0]) < 1000
