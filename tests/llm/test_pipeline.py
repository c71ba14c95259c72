"""The corpus pipeline from documents to token files."""

import corpus_pipeline
from roadlens.llm import corpus
from tests.llm.rows import documents
from tests.support import data_dir


def test_stages_keep_clean_documents_once(spark):
    docs, kept = corpus.documents(spark, data_dir("sf0.01")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus.stored(stage(spark, docs, data_dir("sf0.01")), "pipeline-test")
        assert docs.columns == corpus.DOCUMENTS.names
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > 0.5 * 1000
    report = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("sf0.01"))
    assert report.count() == kept[-1]


def test_empty_documents_pass_every_stage(spark):
    for rows in ([], [(1, None)]):
        docs = documents(spark, rows)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.count() == 0
