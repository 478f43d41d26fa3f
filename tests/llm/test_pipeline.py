"""The corpus pipeline on the small tables: each stage's decisions hold in what it returns."""

import corpus_pipeline
from relgraph.llm.skip_chain_crf import pattern_spans


def test_stages_on_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, odd_dir).cache()
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    texts = [r.text for r in docs.select("text").collect()]
    assert all(t and not pattern_spans(t) for t in texts)
    packed = corpus_pipeline.STAGES[4][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_documents_stay_if_no_language_is_declared(spark):
    rows = [(1, "A text in some language.", None), (2, "Ein anderer Text.", None), (3, "12 %", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame([(*r, "web", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [(1, "und"), (2, "und")]


def test_a_sequence_holds_one_language(spark):
    """The language found decides which documents are packed together."""
    rows = [(i, "the same words in every document", ("en", "de", "und")[i % 3], "web", 32) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    packed = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert {p.doc_id: p.lang for p in packed} == {r[0]: r[2] for r in rows}
    assert len({p.sequence_id for p in packed}) == len({(p.sequence_id, p.lang) for p in packed}) == 3
