"""Benchmark phrases against a search of every position."""

import random
import re

import pytest

from txnsentry.llm.phrase_index import contamination, drop_contaminated, find_near


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_rule(docs, items):
    found = []
    for key, text in docs:
        own, hit, seen = words(text), set(), set()
        for item, passage in items:
            phrase = words(passage)
            size = min(13, len(phrase))
            for start in range(len(phrase) - size + 1) if size else ():
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == phrase[start:start + size]:
                        hit |= set(range(at, at + size))
                        seen.add(str(item))
        found.append((key, len(own), len(hit), sorted(seen), bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    say = lambda n: [rng.choice(["a", "b", "Été", "7", "the", "x1"]) for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([1, 2, 5, 13, 14, 40])))) for i in range(12)] + [(98, ""), (99, None), (100, "a a a a a a a a a a a a a a a")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "a " * 40)]
    for key in range(4, 40):
        part = words(rng.choice(items)[1])
        cut = rng.randint(0, 3)
        docs.append((key, "-".join([*say(rng.randint(0, 30)), *part[cut:], *say(rng.choice([0, 5, 400]))])))
    return docs, items


def test_hits_match_a_search_of_every_position(spark, tables):
    docs, items = tables
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == by_rule(docs, items)


def test_clean_rows_stay_unchanged(spark, tables):
    docs, items = tables
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, node string")
    kept = drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    clean = {key for key, *_, bad in by_rule(docs, items) if not bad}
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == sorted((k, t, "x") for k, t in docs if k in clean)


def test_an_empty_benchmark_leaves_all_clean(spark, tables):
    docs, _ = tables
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = contamination(table, spark.createDataFrame([], "item_id long, text string"))
    assert found.count() == len(docs) and not found.where("contaminated or n_hit > 0").count()
    assert contamination(table.limit(0), table.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_terms_near_each_other(spark):
    postings = spark.createDataFrame([(1, 0, "a"), (1, 3, "b"), (1, 9, "b"), (2, 5, "b"), (2, 7, "a"), (3, 1, "a")], "node int, at int, term string")
    assert sorted(map(tuple, find_near(postings, ("a", "b"), 3).collect())) == [(1, 0, 3), (2, 7, 5)]


def test_reworded_passages_are_near_their_items(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve kestrel juniper"
    docs = [(0, passage), (1, "a juniper and a kestrel"), (2, "kestrel " + "a " * 12 + "juniper"), (3, "one two three"), (4, None), (5, "a juniper and a kestrel")]
    common = [(10 + i, " ".join(passage.split()[:12])) for i in range(6)]
    items = spark.createDataFrame([(7, passage), (8, "word"), (9, "")], "item_id long, text string")
    found = contamination(spark.createDataFrame(docs + common, "doc_id long, text string"), items, near=True)
    rows = {row.doc_id: row for row in found.collect()}
    assert {key for key, row in rows.items() if row.near_items == ["7"]} == {0, 1, 5}
    assert all(row.near_items == [] for key, row in rows.items() if key not in (0, 1, 5))
    assert rows[0]["items"] == ["7"] and rows[1]["items"] == [] and rows[1].n_hit == 0 and not rows[1].contaminated
