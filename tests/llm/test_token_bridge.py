"""Links and groups against a comparison of all tokens of both vocabularies, encoded by their own libraries."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnsentry.llm.token_bridge import BytePairs, align_tokens, weigh_links

TEXTS = ["the theory of\tthings", "été 漢字 😀😀 naïve", " a\nb   c ", "x" * 300, "\n\n  \n", None, "", "a ▁ mark", "<|endoftext|> is text </s>",
         "unbelievably long-winded words, aren't they?", "1234567 89", "the the the the", "\r\nno spaces,here;at:all", "nul \x00 byte"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_rule(texts, files):
    """Figures of each text from the byte ranges of all its tokens."""
    one, other = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    raw_a = BytePairs(open(files[0], encoding="utf-8").read()).raw
    raw_b = lambda i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
    found, count = [], Counter()
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        spelled = [[raw_a[i] for i in a], [raw_b(i) for i in b]]
        if any(b"".join(s) != (" " + (text or "")).encode() for s in spelled):
            a, b, spelled = [], [], [[], []]
        spans = [[(sum(map(len, s[:i])), sum(map(len, s[:i + 1]))) for i in range(len(s))] for s in spelled]
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        inside = lambda ids, side, low, high: ",".join(str(i) for i, (s, e) in zip(ids, side) if low <= s and e <= high)
        groups = [inside(a, spans[0], low, high) + "|" + inside(b, spans[1], low, high) for low, high in zip([0, *ends], ends)]
        count.update(links)
        found.append((len(a), len(b), len(groups), len(links), ";".join(groups), links))
    most = {}
    for (_, y), n in count.items():
        most[y] = max(most.get(y, 0), n)
    return [(*row, sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links)) for *row, links in found]


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0])
def test_links_match_all_pairs_of_tokens(spark, files, broadcast_pairs):
    texts = TEXTS + TEXTS[:4]
    docs = spark.createDataFrame([(i % 15, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    weighed = weigh_links(align_tokens(docs, *files), broadcast_pairs)
    expected = [(i % 15, *row) for i, row in enumerate(by_rule(texts, files))]
    assert sorted(map(tuple, weighed.collect())) == sorted(expected)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_tokens(docs, *files)).count() == 0
