"""Personal data in texts: patterns, and a skip-chain conditional random field that extends them.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. They miss a number that is
written once in full and later without its prefix, or one with a typing variant. The field finds these:
its variables are the tokens that hold a digit or an @ sign (a number in groups is one), its labels the four kinds and ``none``.
Each token has potentials for its shape and context; neighbouring tokens share one, and so do distant
tokens that are equal or end in the same digits (the skip chain). A token that a pattern covers has its
label given. Messages are passed along all links until labels agree across the document. However often
a token is repeated, each repeat is linked to a given one directly. It is added if its probability for a
kind reaches ``threshold``.

Weights are fitted by pseudo-likelihood on at most ``SAMPLE_ROWS`` rows that may hold personal data,
labelled by the patterns. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.components import joining_links
from relgraph.sources.tables import table_path

FEATURES = 12
KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 2000
GIVEN = 1e9  # outweighs the messages of any number of links
AGREEMENT = 8.0  # how strongly equal tokens agree before any row says otherwise
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = re.compile(r"[0-9@]+")
_BLANK = re.compile(r"\s")
_DIGITS = re.compile(r"[0-9]+")
_GROUPS = re.compile(r"[0-9]+(?:(?:[ \xa0.-]|[ \xa0.-]?[()][ \xa0.-]?)[0-9]+)+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all patterns' finds, by kind and start."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for found in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", found[0])) <= 19 and luhn(digits):
            spans.append((2, *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append((3, *found.span()))
    return spans


def grouped_numbers(text: str, base: list[Span]) -> list[tuple[int, int]]:
    """Numbers written in groups with blanks between them: the cards and phones of ``base``, and others that
    end in the same seven digits as one of these. A number reaches back as far as its digits agree."""
    known, taken = defaultdict(set), sorted((start, end) for _, start, end in base)
    numbers = [(start, end) for kind, start, end in base if kind >= 2]
    for start, end in numbers:
        digits = _NOT_DIGIT.sub("", text[start:end])
        known[digits[-7:]].add(digits)
    for run in _GROUPS.finditer(text) if known else ():
        groups = [g.span() for g in _DIGITS.finditer(text, *run.span())]
        last = len(groups) - 1
        while last >= 0:
            digits, first, same = "", last + 1, set()
            for i in range(last, -1, -1):
                digits = text[slice(*groups[i])] + digits
                if same and not any(n.endswith(digits.lstrip("0")) for n in same):
                    break
                if len(digits) >= 7:
                    same = same or known.get(digits[-7:], set())
                    if not same:
                        break
                    first = i
            if first <= last:
                start, end = groups[first][0], groups[last][1]
                start -= text[start - 1:start] == "(" and ")" in text[start:end]
                before = bisect_left(taken, (end,)) - 1
                if before < 0 or taken[before][1] <= start:
                    numbers.append((start, end))
            last = min(first, last) - 1
    return sorted(n for n in numbers if _BLANK.search(text, *n))


def tokens(text: str, base: list[Span]) -> list[tuple[int, int]]:
    """Numbers in groups, and other runs between blanks that hold a digit or an @ sign."""
    found, end = [], 0
    for mark in _MARKS.finditer(text):
        if mark.start() < end:
            continue
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        blank = _BLANK.search(text, mark.end())
        end = blank.start() if blank else len(text)
        found.append((start, end))
    numbers = grouped_numbers(text, base)
    after = [bisect_right(numbers, start, key=lambda n: n[1]) for start, _ in found]
    return sorted(numbers + [t for t, i in zip(found, after) if i == len(numbers) or numbers[i][0] >= t[1]])


def features(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Unary features: the token's shape and context."""
    rows = np.zeros((len(spans), FEATURES))
    for row, (start, end) in zip(rows, spans):
        token = text[start:end]
        digits = len(_NOT_DIGIT.sub("", token[:64]))
        row[0] = 1
        row[1 + min(digits // 4, 4)] = 1
        row[6] = "@" in token
        row[7] = token.count(".", 0, 64) == 3
        row[8] = digits < 0.5 * min(len(token), 64)
        row[9] = any(c in token[:64] for c in "()-")
        row[10] = "+" in text[max(0, start - 2):start + 1]
        row[11] = end - start > 24
    return rows


def links(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring tokens, and pairs of one token and the next that is equal or ends in the
    same seven digits."""
    chain = [(i, i + 1) for i, (a, b) in enumerate(zip(spans, spans[1:])) if b[0] - a[1] <= 2]
    last: dict[str, int] = {}
    skip = set()
    for i, (start, end) in enumerate(spans):
        token = text[start:end].strip(".,;:!?()[]<>\"'").lower()
        digits = _NOT_DIGIT.sub("", token)
        for key in (token, digits[-7:] if len(digits) >= 7 else ""):
            if len(key) >= 5:
                if key in last and last[key] != i:
                    skip.add((last[key], i))
                last[key] = i
    return tuple(np.array(sorted(x), np.int64).reshape(-1, 2) for x in (chain, skip))


def given_links(skip: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The skip links with each token that they connect to a given one, over any number of others, linked
    to the latest given one before it or else the first after it; and which tokens these are."""
    group = joining_links(skip[:, 0], skip[:, 1], len(labels)).tolist()
    source = np.full(len(labels), -1)
    for order in (range(len(labels) - 1, -1, -1), range(len(labels))):
        given: dict[int, int] = {}
        for i in order:
            if labels[i] < 4:
                given[group[i]] = i
            elif group[i] in given:
                source[i] = given[group[i]]
    held = source >= 0
    others = skip[~held[skip].any(axis=1)]
    return np.concatenate([others, np.stack([source[held], np.flatnonzero(held)], axis=1)]), held


def covered(spans: list[tuple[int, int]], found: list[Span]) -> np.ndarray:
    """The kind of the pattern that covers each token, or 4."""
    labels = np.full(len(spans), 4)
    starts = np.array([s for s, _ in spans])
    for kind, start, end in reversed(found):
        for i in range(max(int(np.searchsorted(starts, start, "right")) - 1, 0), int(np.searchsorted(starts, end))):
            if spans[i][1] > start:
                labels[i] = kind
    return labels


class SkipChainField:
    """Unary weights and the strengths of agreement along the chain and the skips."""

    def __init__(self, unary: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.unary, self.chain, self.skip = unary, chain, skip

    @classmethod
    def fit(cls, texts: list[str], rounds: int = 300) -> SkipChainField:
        """Gradient ascent on the pseudo-likelihood: each label given its token and its neighbours' labels."""
        rows, near, far, truth = [np.zeros((0, FEATURES))], [np.zeros((0, 5))], [np.zeros((0, 5))], [np.zeros(0, np.int64)]
        for text in texts:
            base = pattern_spans(text)
            spans = tokens(text, base)
            labels = covered(spans, base)
            rows.append(features(text, spans))
            truth.append(labels)
            for out, pairs in zip((near, far), links(text, spans)):
                votes = np.zeros((len(spans), 5))
                np.add.at(votes, (pairs[:, 0], labels[pairs[:, 1]]), 1)
                np.add.at(votes, (pairs[:, 1], labels[pairs[:, 0]]), 1)
                out.append(votes)
        x = np.concatenate([np.concatenate(p) for p in (rows, near, far)], axis=1)
        y = np.eye(5)[np.concatenate(truth)]
        prior, speed = np.zeros((x.shape[1], 5)), np.zeros((x.shape[1], 5))
        prior[FEATURES + 5:] = AGREEMENT * np.eye(5)
        weights = prior.copy()
        for _ in range(rounds if len(x) else 0):
            scores = x @ weights
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope = x.T @ (y - p / p.sum(axis=1, keepdims=True)) / len(x) - 1e-3 * (weights - prior)
            speed = 0.9 * speed + slope
            weights += 0.5 * speed
        chain, skip = weights[FEATURES:-5], weights[-5:]
        return cls(weights[:FEATURES], (chain + chain.T) / 2, (skip + skip.T) / 2)

    def marginals(self, rows: np.ndarray, given: np.ndarray, chain: np.ndarray, skip: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Label probabilities by loopy message passing, damped by half. ``given``: known kinds, or 4."""
        own = rows @ self.unary
        own[np.flatnonzero(given < 4), given[given < 4]] += GIVEN
        pairs = np.concatenate([chain, skip])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        bonds = np.concatenate([np.broadcast_to(self.chain, (len(chain), 5, 5)), np.broadcast_to(self.skip, (len(skip), 5, 5))])
        bonds, back = np.concatenate([bonds, bonds]), np.roll(np.arange(2 * len(pairs)), len(pairs))
        sent = np.zeros((len(source), 5))
        for _ in range(rounds if len(pairs) else 0):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + bonds, axis=1)
            sent = (sent + new - new.max(axis=1, keepdims=True)) / 2
        np.add.at(own, target, sent)
        p = np.exp(own - own.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def spans(self, text: str, threshold: float) -> tuple[list[Span], list[Span]]:
        """The patterns' spans, and those with the field's own added, by kind and start."""
        base = pattern_spans(text)
        if not base:  # without a find in the document nothing supports a label
            return base, base
        places = tokens(text, base)
        labels = covered(places, base)
        chain, skip = links(text, places)
        skip, held = given_links(skip, labels)
        p = self.marginals(features(text, places), labels, chain, skip)[:, :4]
        added = [(int(p[i].argmax()), *places[i]) for i in np.flatnonzero(held & (p.max(axis=1) >= threshold))]
        return base, sorted(base + added)


def fit_field(df: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> SkipChainField:
    """Fit on at most ``rows`` texts that hold an @ or a + sign, each of at most 20,000 characters."""
    sample = df.select(F.col(text).alias("text")).where(F.col("text").rlike("[@+]") & (F.length("text") <= 20_000)).limit(rows)
    return SkipChainField.fit([r["text"] for r in sample.collect()])


def find_personal_data(field: SkipChainField, text: Column, threshold: float = 0.9) -> Column:
    """A struct of ``base`` (the patterns' spans), ``spans`` (with the field's own) and ``redacted`` (the
    text with each span replaced by its kind). Places count characters; ends are exclusive."""
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

    @F.arrow_udf(T.StructType([T.StructField("base", span), T.StructField("spans", span), T.StructField("redacted", T.StringType())]))
    def find(texts: pa.Array) -> pa.Array:
        base, spans, redacted = [], [], []
        for value in texts:
            value = value.as_py()
            own, every = field.spans(value or "", threshold)
            for out, found in ((base, own), (spans, every)):
                out.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found])
            if every:
                parts, at = [], 0
                for kind, start, end in sorted(every, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [value[at:start], f"<{KINDS[kind].upper()}>"]
                    at = max(at, end)
                value = "".join([*parts, value[at:]])
            redacted.append(value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(base, kind), pa.array(spans, kind), pa.array(redacted, pa.string())], ["base", "spans", "redacted"])

    return find(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", find_personal_data(fit_field(docs), F.col("text")).alias("f")).select("doc_id", "f.base", "f.spans")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
