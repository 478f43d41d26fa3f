"""Language identification by Bayesian fusion of four kinds of evidence.

For each row the log-likelihoods of its text under a character model of each language are added to
the evidence of the declared language and of the host's address suffix, and to a prior of its host.
The likelihoods of declarations and suffixes, and the host priors, are grouped counts over all rows;
a host's prior is smoothed towards that of its domain, and this one towards the whole corpus.

Every declared language has a character model. The models are fitted on a seeded sample of about
``SAMPLE_ROWS`` rows that declare a language, or more where there are many languages: each has
``LEAST_ROWS`` if it is declared so often. A model takes ``BUCKETS`` numbers of memory. Text that is a hundred times less
likely under every language than under equally likely characters has the language ``und``
(undetermined), as have null and empty texts and those without a letter. Missing declarations, suffixes and hosts count as no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.arrays import LOWER, slices, utf8
from relgraph.llm.stages import staged
from relgraph.sources.tables import table_path

SAMPLE_ROWS = 20_000
LEAST_ROWS = 300
BUCKETS = 1 << 14
SALTS = 16
SCORED_BYTES = 1 << 18  # of text scored at a time
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes with at least two letters, over all texts, and where each text's start."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    letters = _LETTERS[data]
    data = np.where(letters, data, 32).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kept = letters[:-2] + letters[1:-1] + letters[2:] >= 2
    borders = offsets[1:-1]
    kept[np.concatenate([borders - 1, borders - 2]).clip(0, len(kept) - 1)] = False
    places = np.flatnonzero(kept)
    hashed = (data[:-2][places] * np.uint32(0x9E3779B1) + data[1:-1][places] * np.uint32(0x85EBCA6B) + data[2:][places] * np.uint32(0xC2B2AE35))
    return (hashed >> np.uint32(18)).astype(np.int64), np.searchsorted(places, offsets)


def fit_models(df: DataFrame, text: str, declared: str, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Log-probabilities of hashed trigrams by declared language."""
    labelled = df.where(F.col(declared).isNotNull()).select(F.col(declared).alias("language"), F.col(text).alias("text"))
    sizes = labelled.groupBy("language").count().collect()
    total = sum(r["count"] for r in sizes)
    if not total:
        return {}
    known = [r["language"] for r in sizes]
    fractions = {r["language"]: min(1.0, max(sample_rows / total, max(sample_rows / len(known), LEAST_ROWS) / r["count"])) for r in sizes}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                names = np.array(part.column("language").to_pylist(), object)
                grams, starts = trigrams(part.column("text"))
                names = np.repeat(names, np.diff(starts))
                for name in set(names):
                    sums[name] = sums.get(name, 0) + np.bincount(grams[names == name], minlength=BUCKETS)
        for name, counts in sums.items():
            yield pa.record_batch({"language": [name], "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))})

    partial = labelled.sampleBy("language", fractions, seed=7).mapInArrow(count, "language string, counts array<long>")
    sums = partial.select("language", F.posexplode("counts").alias("bucket", "n")).where("n > 0").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    models = {name: np.full(BUCKETS, 0.5) for name in known}
    for r in sums.toLocalIterator():  # at most BUCKETS rows a language
        models[r["language"]][r["bucket"]] += r["n"]
    return {name: np.log(counts / counts.sum()) for name, counts in sorted(models.items())}


def _text_evidence(models: dict[str, np.ndarray]):
    """A function giving the log-likelihood ratio of each language to equally likely characters.
    Neighbouring runs share their characters, so each counts as a third."""
    tables = [(m + np.log(BUCKETS)) / 3 for m in models.values()]

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [np.zeros((0, len(tables)))]
            for part in slices(pa.record_batch([texts], ["text"]), "text", SCORED_BYTES):
                grams, starts = trigrams(part.column(0))
                found = np.empty((len(starts) - 1, len(tables)))
                for i, table in enumerate(tables):
                    sums = np.concatenate(([0.0], np.cumsum(table[grams])))
                    found[:, i] = sums[starts[1:]] - sums[starts[:-1]]
                rows.append(found)
            values = np.concatenate(rows)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(tables), pa.int32()), pa.array(values.ravel()))

    return score


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _smoothed(counts: Column, prior: Column, strength: float) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, prior, lambda c, p: (c + strength * p) / (total + strength))


def identify_languages(df: DataFrame, text: str = "text", declared: Column | None = None, host: Column | None = None,
                       strength: float = 10.0) -> DataFrame:
    """Add ``language``, its ``language_probability`` and ``text_language``, the guess from text alone.
    A column of ``df`` with one of these names is replaced."""
    none = F.lit(None).cast("string")
    df = df.drop("language", "language_probability", "text_language")
    rows = df.withColumns({"_declared": none if declared is None else declared, "_host": F.lower(none if host is None else host)})
    models = fit_models(rows, text, "_declared")
    names, n = list(models), len(models)
    if not n:
        return df.withColumns({"language": F.lit("und"), "language_probability": F.lit(0.0), "text_language": F.lit("und")})
    labels = F.array(*map(F.lit, names))
    rows = (rows.withColumn("_text", _text_evidence(models)(F.col(text)))
            .withColumn("_guess", F.when(F.array_max("_text") > 0, _best(F.col("_text"))))
            .withColumns({"_suffix": F.element_at(F.split("_host", r"\."), -1), "_domain": F.substring_index("_host", ".", -2)}))
    # Rows without a guess go after the table is written: a condition before that would score each text a second time.
    groups = staged(rows.groupBy("_declared", "_host", "_suffix", "_domain", "_guess").agg(F.count(F.lit(1)).cast("double").alias("c")),
                    "language-evidence").where("_guess is not null")

    def summed(*by: str) -> DataFrame:
        """How often each language is the best guess of a group's rows."""
        counts = (groups.groupBy(*by, "_guess").agg(F.sum("c").alias("c")).groupBy(*by)
                  .agg(F.map_from_entries(F.collect_list(F.struct("_guess", "c"))).alias("c")))
        every = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.coalesce(F.try_element_at("c", i), F.lit(0.0)))
        return counts.select(*by, every.alias("_".join(["n", *by])))

    whole = {r["_guess"]: r["c"] for r in groups.groupBy("_guess").agg(F.sum("c").alias("c")).collect()}
    corpus = [(whole.get(i + 1, 0.0) + 1) / (sum(whole.values()) + n) for i in range(n)]
    corpus_column = F.array(*map(F.lit, corpus))

    def likelihood(counts: Column) -> Column:
        """Log of a value's share among the rows of each language, but for a factor they share."""
        share = F.zip_with(_smoothed(counts, corpus_column, strength), corpus_column, lambda p, c: F.ln(p / c))
        return F.coalesce(share, F.array_repeat(F.lit(0.0), n))

    hosts = (summed("_host", "_domain", "_suffix").where("_host is not null").join(summed("_domain"), "_domain").join(summed("_suffix"), "_suffix")
             .withColumn("_prior", _smoothed(F.col("n__host__domain__suffix"), _smoothed(F.col("n__domain"), corpus_column, strength), strength))
             .select("_host", "_prior", likelihood(F.col("n__suffix")).alias("_by_suffix"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    known = summed("_declared").where("_declared is not null").select("_declared", likelihood(F.col("n__declared")).alias("_by_declared"))
    rows = (rows.withColumn("_salt", F.pmod(F.xxhash64(text), F.lit(SALTS)).cast("int")).join(hosts, ["_host", "_salt"], "left")
            .join(F.broadcast(known), "_declared", "left"))
    zero = F.array_repeat(F.lit(0.0), n)
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    prior = F.transform(F.coalesce("_prior", corpus_column ), lambda p: F.ln(p))
    scores = add(add(F.col("_text"), F.coalesce("_by_declared", zero)), add(F.coalesce("_by_suffix", zero), prior))
    total = F.aggregate(F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))), F.lit(0.0), lambda a, x: a + x)
    found = (F.array_max("_text") > -float(np.log(100))) & F.col(text).rlike(r"\p{L}")
    return rows.withColumn("_scores", scores).select(
        *[F.col(f"`{c}`") for c in df.columns], F.when(found, F.element_at(labels, _best(F.col("_scores")))).otherwise("und").alias("language"),
        F.when(found, 1 / total).otherwise(0.0).alias("language_probability"),
        F.coalesce(F.element_at(labels, F.col("_guess")), F.lit("und")).alias("text_language"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup declaration, address suffix and host."""
    markup = r"(?is)<(?:script|style)\b[^>]*>.*?</(?:script|style)>|<!--.*?-->|<[^>]*>"
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", F.regexp_replace("html", markup, " ").alias("text"), F.try_parse_url("url", F.lit("HOST")).alias("host"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"))
    found = identify_languages(pages, "text", F.col("declared"), F.col("host"))
    return found.select("page_id", "host", "declared", "language", "language_probability", "text_language")
