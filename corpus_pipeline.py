"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, as a table with the columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``; the last returns pieces of documents with their language and token ids. Every stage is
written to the shared checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.language_fusion import identify_languages
from relgraph.llm.retrieval_packing import pack_documents
from relgraph.llm.signature_tree import near_duplicate_components
from relgraph.llm.skip_chain_crf import find_personal_data, fit_field
from relgraph.llm.stages import staged
from relgraph.llm.suffix_dedup import remove_repeats
from relgraph.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set the language found from text, declaration and source. Null and empty texts and those without a
    letter go. A text that no language's model explains stays as declared, or else as ``und``."""
    found = identify_languages(docs.select(*COLUMNS), "text", F.col("lang"), F.col("source"))
    language = F.coalesce(F.nullif("language", F.lit("und")), "lang", F.lit("und"))
    return found.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", language).select(*COLUMNS)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays. Rows without an id stay."""
    copies = near_duplicate_components(docs).where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out what an earlier document says in the same 50 bytes or more. Documents of which no word is left go."""
    kept = remove_repeats(docs.select(*COLUMNS))
    return with_text(kept.where("n_removed = 0 or trim(kept_text) != ''"), F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    return with_text(docs, find_personal_data(fit_field(docs), F.col("text"))["redacted"])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, each of related documents in one language."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), part_col="lang")
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_copy),
    ("repeated_passages", without_repeated_passages),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
