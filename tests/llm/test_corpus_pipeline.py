"""Stages of the corpus pipeline."""

from corpus_pipeline import encode
from txnsentry.llm.queries import SEGMENTATIONS


def test_encoded_documents_have_their_next_segmentations(spark):
    docs = spark.createDataFrame([(1, "the theory of things"), (2, "")], "doc_id long, text string")
    found = {row.doc_id: row.alternatives for row in encode(spark, docs, "").collect()}
    assert len(found[1]) == SEGMENTATIONS - 1 and found[2] == []
