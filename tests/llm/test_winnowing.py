"""Winnowing against a plain-Python version of its rule."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnsentry.llm.winnowing import Winnower, fingerprints, likeness


def picked_by_rule(text, gram, window):
    """Positions by the rule itself; gram hashes come from the winnower's own one-gram fingerprints."""
    if not text:
        return []
    gram = min(gram, len(text))
    hashes = [int(Winnower(gram, 1).pick(text[i:i + gram])[0].view(np.uint32)[0]) for i in range(len(text) - gram + 1)]
    window = min(window, len(hashes))
    chosen = []
    for start in range(len(hashes) - window + 1):
        least = min(hashes[start:start + window])
        place = max(i for i in range(start, start + window) if hashes[i] == least)
        if not chosen or chosen[-1] != (least, place):
            chosen.append((least, place))
    return chosen


@pytest.mark.parametrize("gram,window", [(1, 1), (3, 4), (5, 7), (12, 32)])
def test_matches_the_rule(gram, window):
    rng = random.Random(gram)
    for length in (0, 1, 2, 5, 11, 12, 43, 200):
        text = "".join(rng.choice("abé😀") for _ in range(length))
        hashes, places = Winnower(gram, window).pick(text)
        assert list(zip(hashes.view(np.uint32).tolist(), places.tolist())) == picked_by_rule(text, gram, window)


def test_long_texts_are_joined_without_seams():
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("abcdefgh"), 150_000))
    hashes, places = Winnower().pick(text)
    middle = text[60_000:70_000]
    inner_hashes, inner_places = Winnower().pick(middle)
    inside = (places >= 60_000 + 31) & (places < 70_000 - 43)
    kept = (inner_places >= 31) & (inner_places < 10_000 - 43)
    assert places[inside].tolist() == (inner_places[kept] + 60_000).tolist()
    assert hashes[inside].tolist() == inner_hashes[kept].tolist()
    assert (np.diff(places) > 0).all() and np.diff(places).max() <= 32


def test_shared_passages_share_a_fingerprint():
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    for _ in range(50):
        passage = word(43)
        one, other = (set(Winnower().pick(word(70) + passage + word(50))[0].tolist()) for _ in range(2))
        assert one & other


def test_columns_and_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (4, "ab"), (5, "x" * 100)], "id int, text string")
    marks = rows.withColumn("f", fingerprints(F.col("text"))).select("id", "f.*")
    got = {r.id: r for r in marks.collect()}
    assert got[1].hashes == got[2].hashes == []
    assert got[3].hashes == got[4].hashes and len(got[3].hashes) == 1
    assert got[5].positions[0] == 31  # the rightmost of equal hashes
    pairs = marks.crossJoin(marks.select(F.col("id").alias("b"), F.col("hashes").alias("h")))
    alike = {(r.id, r.b): r.s for r in pairs.select("id", "b", likeness(F.col("hashes"), F.col("h")).alias("s")).collect()}
    assert alike[1, 2] == 1 and alike[3, 4] == 1 and alike[1, 3] == 0
