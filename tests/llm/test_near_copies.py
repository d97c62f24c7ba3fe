"""Near-copy groups against sets compared pair by pair."""

import glob
import random
import re

import pytest

from txnsentry.llm.near_copies import BANDS, ROWS, drop_near_copies, least_matches, near_copies
from txnsentry.session import checkpoint_root


def by_rule(rows):
    """Set size and smallest reachable id of each row, from all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 75 * len(one | other) and least[a] > least[b]:
                    least[a], changed = least[b], True
    return sorted((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, least))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [None, "", " \t ", "one two", "ONE\ttwo ", "É one", "é one", "a b c d e", "A b c d  e", "a b c d e f"]
    for _ in range(6):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(120)]
        for _ in range(12):     # a chain: each copy changes the one before
            words = list(words)
            words[rng.randrange(len(words))] = str(rng.random())
            made += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(made)
    return list(enumerate(made))


def test_groups_match_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    assert sorted(map(tuple, near_copies(docs).collect())) == by_rule(rows)


def test_one_of_each_group_stays_with_all_columns(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows * 2], "doc_id long, text string, node string")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, _, own in by_rule(rows) if own]


def test_null_ids_and_empty_tables(spark):
    text = "the same six words stand here"
    docs = spark.createDataFrame([(None, text), (4, text), (None, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in near_copies(docs).collect()}
    assert found == {(None, 2): (4, False), (4, 2): (4, True), (None, 0): (None, True)}
    assert near_copies(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_rarely_pruned():
    rng = random.Random(5)
    least = least_matches()
    assert list(least) == sorted(least) and 0 < least[-1] < 0.75 * BANDS * ROWS
    missed = 0
    for _ in range(20_000):
        matches = [rng.random() < 0.75 for _ in range(BANDS * ROWS)]
        missed += any(sum(matches[:12 * (i + 1)]) < m for i, m in enumerate(least))
    assert missed <= 2


def test_a_large_group_costs_few_pairs_for_each_text(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]        # made-up words; every version replaces some of them by new ones
    versions = [base]
    for i in range(400):
        words = list(base)
        for place in rng.sample(range(150), rng.randint(1, 6)):
            words[place] = f"v{i}x{place}"
        versions.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(versions)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = set(glob.glob(f"{checkpoint_root(spark)}/near-copies-*"))
    assert sorted(map(tuple, near_copies(docs).collect())) == by_rule(rows)
    (work,) = set(glob.glob(f"{checkpoint_root(spark)}/near-copies-*")) - before
    compared = sum(spark.read.parquet(f).count() for f in glob.glob(f"{work}/**/candidates", recursive=True))
    assert compared < 8 * len(rows)
