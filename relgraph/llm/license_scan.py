"""License texts and phrases in documents, found by voting on offset diagonals.

Every run of three words of every document is joined with the places where known templates hold the
same run. Matches of one copy of a template lie on one diagonal: their place in the document less
their place in the template is the same. Votes are counted by diagonal, neighbouring diagonals are
merged, since a changed text shifts by a few words, and each merged span is verified by the share of
the template that it covers. The words that tell licenses apart, such as a version number or
"noncommercial", must all be there. A phrase counts only where its own diagonal holds all of it.

Words are runs of digits, letters and characters outside ASCII; A-Z match a-z. Null and empty texts
have no words and no labels. The templates are a short fixed list, so their table is broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.arrays import ALPHANUMERIC, LOWER, gram_hashes, slices, span_hashes, utf8, word_spans
from relgraph.sources.tables import table_path

GRAM = 3
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_GNU = [("gpl-2", "", "2"), ("gpl-3", "", "3"), ("lgpl-2", "library ", "2"), ("lgpl-2.1", "lesser ", "2 1"), ("lgpl-3", "lesser ", "3"), ("agpl-3", "affero ", "3")]
_FREE = "this program is free software you can redistribute it and or modify it under the terms of the"
_CREATIVE_COMMONS = {
    "cc-by": ["{}"], "cc-by-sa": ["sharealike {}", "share alike {}"], "cc-by-nc": ["noncommercial {}", "non commercial {}"],
    "cc-by-nd": ["noderivatives {}", "noderivs {}"], "cc-by-nc-sa": ["noncommercial sharealike {}", "non commercial share alike {}"],
    "cc-by-nc-nd": ["noncommercial noderivatives {}", "noncommercial noderivs {}"]}
#: Public license notices and the opening sentences of license texts. Words in brackets tell a license from others.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"],
    "apache-2": ["licensed under the [apache license version 2 0] the license you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following "
            "conditions are met"],
    "mpl-2": ["this source code form is subject to the terms of the [mozilla public license v 2 0]"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "all-rights-reserved": ["all rights reserved no part of this publication may be reproduced"],
} | {
    label: [f"{_FREE} [gnu {kind}general public license] as published by the free software foundation either [version {version} of] the license "
            "or at your option any later version",
            f"{_FREE} [gnu {kind}general public license version {version}] as published by the free software foundation",
            f"licensed under the [gnu {kind}general public license version {version}]",
            f"licensed under the [gnu {kind}general public license v{version}]"] for label, kind, version in _GNU
} | {
    label: [f"this work is licensed under a creative [commons attribution {terms.format(version)}] {port} license"
            for terms in kinds for version, port in (("4 0", "international"), ("3 0", "unported"))] for label, kinds in _CREATIVE_COMMONS.items()
}


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), rows


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """The number of words of each text."""
    counts = [np.zeros(0, np.int64)]
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        data, offsets = utf8(part.column(0))
        counts.append(np.diff(word_spans(LOWER[data], offsets, ALPHANUMERIC)[2]))
    return pa.array(np.concatenate(counts))


@F.arrow_udf(T.ArrayType(T.LongType()))
def word_grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hashes of all runs of three words of each text, in order."""
    for texts in batches:
        parts = []
        for part in slices(pa.record_batch([texts], ["text"]), "text"):
            words, rows = _words(part.column(0))
            grams = gram_hashes(words, GRAM).view(np.int64)
            counts = np.maximum(np.diff(rows) - GRAM + 1, 0)
            ends = np.concatenate(([0], np.cumsum(counts)))
            places = np.arange(ends[-1]) + np.repeat(rows[:-1] - ends[:-1], counts)
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams[places])))
        yield pa.chunked_array(parts, pa.list_(pa.int64())).combine_chunks()


def template_table(spark: SparkSession, phrases: dict[str, str], notices: dict[str, list[str]]) -> DataFrame:
    """One row for each run of three words of each template. ``telling``: whether it lies within brackets."""
    templates = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for label, texts in notices.items() for t in texts]
    rows = []
    for number, (text, label, phrase) in enumerate(templates):
        grams = gram_hashes(_words(pa.array([text]))[0], GRAM).view(np.int64).tolist()
        if not grams:
            raise ValueError(f"a template needs {GRAM} words: {text}")
        telling = set()
        for part in re.finditer(r"\[([^]]*)\]", text):
            first = len(text[:part.start()].split())
            telling.update(range(first, first + len(part[1].split()) - GRAM + 1))
        rows += [(h, i, i in telling, number, len(grams), len(telling), label, phrase) for i, h in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, at int, telling boolean, template int, grams int, needed int, label string, phrase boolean")


def license_spans(df: DataFrame, id_col: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, list[str]] = NOTICES, shift: int = 3, coverage: float = 0.7) -> DataFrame:
    """The verified spans: ``(id, label, phrase, first_word, end_word, coverage)``. Diagonals at most
    ``shift`` words apart are merged; a notice needs ``coverage`` of its runs and all telling ones, and of notices that
    start at one word the fullest counts. Rows that share an id are read as one document."""
    grams = df.select(F.col(id_col).alias("id"), F.posexplode(word_grams(F.col(text))).alias("place", "gram"))
    hits = grams.join(F.broadcast(template_table(df.sparkSession, phrases, notices)), "gram")
    template = ["id", "template", "grams", "needed", "label", "phrase"]
    votes = (hits.withColumn("diagonal", F.col("place") - F.col("at")).groupBy(*template, "diagonal")
             .agg(F.collect_set("at").alias("held"), F.collect_set(F.when(F.col("telling"), F.col("at"))).alias("told"), F.min("place").alias("first"), F.max("place").alias("last")))
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > shift)).cast("int"), F.lit(1))
    merged = (votes.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_diagonal)).groupBy(*template, "span")
              .agg(*[F.size(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("held", "told")], F.min("first").alias("first_word"),
                   (F.max("last") + GRAM).alias("end_word")))
    at_place = Window.partitionBy("id", "phrase", "first_word")
    return (merged.withColumn("coverage", F.col("held") / F.col("grams"))
            .where("told = needed").where(F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(coverage))
            .withColumn("best", F.max("coverage").over(at_place)).where("phrase or coverage = best")
            .select("id", "label", "phrase", "first_word", "end_word", "coverage"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    base = F.col("phrase")
    labels = license_spans(docs).groupBy(F.col("id").alias("doc_id")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("coverage").alias("score"))
    return (docs.select("doc_id", word_count("text").alias("n_words")).join(labels, "doc_id", "left")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
