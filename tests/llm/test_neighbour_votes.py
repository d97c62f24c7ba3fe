"""Quality scores on documents whose labels were not learnt from."""

import random

from txnsentry.llm.neighbour_votes import fit_quality, quality_score


def invented_documents(count):
    """Invented sentences (label 1) and strings of random signs (label 0), by turns."""
    rng = random.Random(5)
    words = "the a river house walks slowly under old bridge and sees many small birds near water while children play".split()
    for i in range(count):
        good = i % 2
        yield i, " ".join(rng.choice(words) if good else "".join(rng.choice("xqz#%0179$") for _ in range(5)) for _ in range(80)), good


def test_held_out_documents_are_told_apart(spark):
    rows = list(invented_documents(200))
    docs = spark.createDataFrame([(i, text, 9) for i, text, _ in rows] + [(900, None, 9), (901, "", 9), (0, rows[0][1], 9)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i < 120] + [(5000, 1), (None, 1), (121, None)], "doc_id long, quality int")
    found = {i: score for i, score in docs.select("doc_id", quality_score(docs, fit_quality(docs, labels))).collect()}
    assert all(0 <= score <= 1 for score in found.values())
    assert sum((found[i] >= 0.5) == bool(good) for i, _, good in rows if i >= 120) >= 78
    assert found[900] == found[901] == 0.5
    unknown = fit_quality(docs, labels.limit(0))
    assert {score for score, in docs.select(quality_score(docs, unknown)).collect()} == {0.5}
