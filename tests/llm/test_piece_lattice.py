"""Segmentation against all segmentations of short words, and exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txnsentry.llm.piece_lattice import Pieces, decode_ids, encode_block, encode_texts

TEXTS = [None, "", " ", "a", " a\nb  ▁c ", "the theory of\tthings", "été 漢字 😀😀", "x" * 40, "\n\n  \n", "▁▁", "the the  the",
         "né à\r\nla fin"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_file):
    with open(model_file, "rb") as file:
        return Pieces(file.read())


def every_way(pieces, word):
    """All segmentations of a word as (score, ids)."""
    shown = word.replace("▁", "\ud800").replace(" ", "▁")

    def ways(at):
        if at == len(shown):
            yield 0.0, ()
        for end in range(at + 1, len(shown) + 1):
            score, found = pieces.known.get(shown[at:end], (None, None))
            if found is None and end == at + 1:
                score, ids = pieces.unknown, tuple(pieces.bytes[b] for b in word[at].encode())
            elif found is None:
                continue
            else:
                ids = (found,)
            for more, rest in ways(end):
                yield score + more, ids + rest
    return sorted(ways(0), key=lambda way: -way[0])


def test_words_against_all_segmentations(pieces):
    rng = random.Random(3)
    words = [" the", " things", "\n", " ", "   x", "é漢a", "▁b", *{"".join(rng.choice("etahion s") for _ in range(n)) for n in range(1, 9)}]
    flat, lengths, scores, losses = pieces.best_paths(words)
    ends = np.cumsum(lengths)
    for word, end, length, score, loss in zip(words, ends, lengths, scores, losses):
        ways = every_way(pieces, word)
        assert score == ways[0][0]
        assert (score, tuple(flat[end - length:end].tolist())) in ways
        assert loss == (ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf)
        found = pieces.n_best(word, 7)
        assert [s for s, _ in found] == [s for s, _ in ways[:7]]
        assert set(found) <= set(ways) and len(set(found)) == len(found)


def applied(ids, changes):
    for change in sorted(changes, key=lambda c: -c["at"]):
        ids = ids[:change["at"]] + change["ids"] + ids[change["at"] + change["replaced"]:]
    return ids


def test_texts_have_their_best_segmentations(pieces):
    text = "the hat is"
    row = encode_block(pieces, [text], 6)[0].as_py()
    ways = every_way(pieces, " " + text)
    assert row["score"] == ways[0][0]
    assert [row["score"] - a["loss"] for a in row["alternatives"]] == [score for score, _ in ways[1:6]]
    for other in row["alternatives"]:
        assert (row["score"] - other["loss"], tuple(applied(row["ids"], other["changes"]))) in ways
        assert pieces.decode(applied(row["ids"], other["changes"])) == text


def test_round_trip_of_odd_texts(spark, model_file):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, model_file, n_best=3)
    assert encoded.columns == ["doc_id", "ids", "score", "alternatives"]
    rows = {r.doc_id: r for r in encoded.withColumn("back", decode_ids(encoded, model_file)).collect()}
    assert len(rows) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS + TEXTS):
        assert rows[i].back == (text or "")
        assert rows[i].ids == rows[i % len(TEXTS)].ids
    assert rows[0].ids == rows[1].ids == [] and rows[0].alternatives == []
    assert encode_texts(docs.where(F.lit(False)), model_file).count() == 0


def test_common_words_are_one_piece(pieces, model_file):
    flat, lengths, _, _ = pieces.best_paths([" the", " and", " that", " for", " with", " people"])
    assert lengths.tolist() == [1] * 6
    text = ("The harbour was quiet when the first boats came in, and nobody on the pier had slept that night. "
            "It took three more hours before anyone understood what the storm had changed along the northern coast.")
    own = SentencePieceProcessor(model_file=model_file).encode(text)
    assert len(encode_block(pieces, [text], 1)[0].as_py()["ids"]) <= 1.03 * len(own)


def test_lattices_solved_together_are_bounded(pieces, monkeypatch):
    """Many words of one size are solved in portions, with the same result."""
    texts = [" ".join(f"w{n:04d}" for n in range(start, start + 300)) for start in (0, 300)]
    whole, solve, cells = encode_block(pieces, texts, 3), Pieces._best_of_size, []

    def recorded(self, codes):
        cells.append(codes.size * (min(self.longest, len(codes)) + 1))
        return solve(self, codes)

    monkeypatch.setattr("txnsentry.llm.piece_lattice._LATTICE_CELLS", 2000)
    monkeypatch.setattr(Pieces, "_best_of_size", recorded)
    assert encode_block(pieces, texts, 3).equals(whole)
    assert len(cells) > 1 and max(cells) <= 2000
