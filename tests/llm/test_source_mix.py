"""The mix against targets worked out one source at a time, and documents taken evenly."""

import random
import re
from collections import defaultdict

import pytest

from txnsentry.llm.source_mix import emitted, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, place string"


def expected_targets(sizes, weights, share, most):
    """Hand out what is left by weight until no source is above its limit."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    full: dict = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        rest = sum(weight[n] for n in names if n not in full)
        target = full | {n: left * weight[n] / rest for n in names if n not in full}
        above = [n for n in names if n not in full and target[n] > most * sizes[n]]
        if not above:
            return target
        full |= {n: most * sizes[n] for n in above}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = [(None, "no id", "a"), (1, None, "a"), (2, "", None), (3, " \t ", "empty"), (4, "x", "é"), (5, "one word two", "tiny")]
    for i in range(3000):       # half of all rows are in one source
        made.append((10 + i, " ".join(["w"] * int(rng.paretovariate(1.1)) * 3), rng.choice(["a", "b", None, "hot", "hot", "hot"])))
    return [(i, t, s, "x", "y") for i, t, s in made + made[:50]]


def test_sources_reach_their_targets(spark, rows):
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), (3, 1, 2), share=1.5, most=2).collect()
    assert len(mixed) == len(rows)
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, *_ in rows]
    assert sorted(m["size"] for m in mixed) == sorted(words)
    sizes, longest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for (_, _, source, *_), n in zip(rows, words):
        sizes[source] += n
        longest[source] = max(longest[source], n)
    target = expected_targets(sizes, (3, 1, 2), 1.5, 2)
    for m in mixed:
        assert m["source_size"] == sizes[m["source"]] and m["target"] == pytest.approx(target[m["source"]])
        assert 0 <= m["copies"] <= 2
        taken[m["source"]] += m["copies"] * m["size"]
    for source, words_taken in taken.items():
        assert abs(words_taken - target[source]) <= 2 * longest[source]


def test_reruns_agree_however_rows_are_dealt(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    one, other = (sorted(map(repr, mix_sources(d, (3, 1, 2), 1.5).collect())) for d in (docs, docs.repartition(7)))
    assert one == other


def test_copies_are_emitted_one_by_one(spark, rows):
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), (1,), share=1.5)
    assert emitted(mixed).count() == sum(m["copies"] for m in mixed.collect())
    assert {r["copies"] for r in emitted(mixed).select("copies").distinct().collect()} == {1, 2}


def test_tables_without_rows_or_words(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, text string, source string")
    assert [(r["target"], r["copies"]) for r in mix_sources(docs, (1,)).collect()] == [(0.0, 0)]
    assert mix_sources(docs.limit(0), (1,)).count() == 0
