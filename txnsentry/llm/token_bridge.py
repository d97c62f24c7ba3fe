"""Which tokens of one vocabulary stand for which tokens of another.

Both tokenizers encode the whole text.  Where a token of each ends at the same byte and
the next ones both begin with a space, the text is cut: these anchors make windows of
about a word.  Words repeat, so a window is aligned once for each pair of id tuples and
remembered.  Within a window, tokens whose bytes overlap are linked, and every shared
end closes a group.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txnsentry.operators.skew import salted_join
from txnsentry.session import new_work_dir

# How byte-level vocabularies of this kind cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BROADCAST_PAIRS = 1_000_000        # different links (about 50 bytes each) that every executor may hold; more are joined
_REMEMBERED = 500_000              # windows remembered by a task, about 400 bytes each
_SHORT = 64                        # tokens of a window worth remembering
_OTHER = 1 << 30                   # added to the ids of the second vocabulary
_BLOCK_CHARS = 2_000_000           # texts handed on together: bounds memory


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes: printable ones for themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A byte-level vocabulary, from the text of its JSON file."""

    def __init__(self, text: str):
        model, letters = json.loads(text)["model"], _byte_letters()
        spelled = lambda token: bytes(letters[c] for c in token)
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ordered = [*letters, *merges]
        ranks = {spelled(token): rank for rank, token in enumerate(ordered)}
        self.encoding = tiktoken.Encoding("pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([model["vocab"][token] for token in ordered], dtype=np.int32)
        self.raw = {model["vocab"][token]: spelled(token) for token in ordered}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.ids[self.encoding.encode_ordinary(" " + text)] for text in texts]


class WordPieces:
    """A vocabulary of pieces, from the bytes of its model file."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        names = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        self.raw = {i: bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.int32) for ids in self.processor.encode(texts, num_threads=1)]


class Windows(dict):
    """Groups as text, their number and the links of a window, by its ids: those of one side, then the others marked."""

    def __init__(self, lengths: tuple[list[int], list[int]]):
        super().__init__()
        self.lengths = lengths

    def __missing__(self, key: bytes) -> tuple[str, int, bytes]:
        ids = array("i", key).tolist()
        cut = bisect_left(ids, _OTHER)                      # all marked ids are greater than all others
        window = self._aligned(ids[:cut], [i - _OTHER for i in ids[cut:]])
        if len(ids) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[key] = window
        return window

    def _aligned(self, a: list[int], b: list[int]) -> tuple[str, int, bytes]:
        lengths_a, lengths_b = self.lengths
        if len(a) == len(b) == 1:
            return f"{a[0]}|{b[0]}", 1, array("q", [a[0] << 32 | b[0]]).tobytes()
        groups, links = [], []
        i = j = from_a = from_b = 0
        end_a, end_b = lengths_a[a[0]], lengths_b[b[0]]
        while True:
            links.append(a[i] << 32 | b[j])
            if end_a == end_b:
                i, j = i + 1, j + 1
                groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                if i == len(a):
                    return ";".join(groups), len(groups), array("q", links).tobytes()
                from_a, from_b, end_a, end_b = i, j, end_a + lengths_a[a[i]], end_b + lengths_b[b[j]]
            elif end_a < end_b:
                i += 1
                end_a += lengths_a[a[i]]
            else:
                j += 1
                end_b += lengths_b[b[j]]


class Spelling:
    """The bytes of a vocabulary's tokens, one after the other."""

    def __init__(self, raw: dict[int, bytes]):
        tokens = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spells(self, ids: np.ndarray, ends: np.ndarray, text: bytes) -> bool:
        """Whether the tokens, which end at ``ends``, make up the text."""
        if ends[-1] != len(text):
            return False
        sizes = self.sizes[ids]
        letters = self.letters[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(len(text))]
        return letters.tobytes() == text


class Bridge:
    """Aligns the tokens of two vocabularies over the same text."""

    def __init__(self, a: BytePairs, b: WordPieces):
        self.sides = a, b
        self.spellings = Spelling(a.raw), Spelling(b.raw)
        self.windows = Windows(tuple(s.sizes.tolist() for s in self.spellings))

    def _cuts(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin and end, in tokens of either side."""
        ending = np.zeros(ends_a[-1] + 1, dtype=bool)
        ending[ends_b] = True
        at = np.flatnonzero(ending[ends_a[:-1]] & self.spellings[0].spaced[a[1:]]) + 1
        other = np.searchsorted(ends_b, ends_a[at - 1]) + 1
        both = self.spellings[1].spaced[b[other]]
        return np.concatenate([[0], at[both], [len(a)]]), np.concatenate([[0], other[both], [len(b)]])

    def align(self, text: str, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, str, np.ndarray] | None:
        """Numbers of tokens and groups, groups and links; None where a vocabulary does not spell the text."""
        spelled = (" " + text).encode()
        if not len(a) or not len(b):
            return None
        ends_a, ends_b = (np.cumsum(s.sizes[ids]) for s, ids in zip(self.spellings, (a, b)))
        if not (self.spellings[0].spells(a, ends_a, spelled) and self.spellings[1].spells(b, ends_b, spelled)):
            return None
        cuts_a, cuts_b = self._cuts(a, b, ends_a, ends_b)
        # Each window's ids in one place: those of one side, then those of the other.
        ids = np.empty(len(a) + len(b), dtype=np.int32)
        ids[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
        ids[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b + _OTHER
        data, edges = ids.tobytes(), (4 * (cuts_a + cuts_b)).tolist()
        groups, counts, links = zip(*[self.windows[data[i:j]] for i, j in zip(edges, edges[1:])])
        return len(a), len(b), sum(counts), ";".join(groups), np.frombuffer(b"".join(links), dtype=np.int64)

    def block(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns of ``ALIGNED`` for some texts."""
        known = [t or "" for t in texts]
        rows = [self.align(t, a, b) if t else None for t, a, b in zip(known, *(side.encode(known) for side in self.sides))]
        rows = [row or (0, 0, 0, "", np.empty(0, np.int64)) for row in rows]
        kinds = [np.unique(row[4], return_counts=True) for row in rows]
        pairs, often = (np.concatenate(column) for column in zip(*kinds))
        offsets = np.concatenate([[0], np.cumsum([len(p) for p, _ in kinds])]).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(often.astype(np.int64))], ["a", "b", "n"])
        counts = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
        return [*counts, pa.array([len(row[4]) for row in rows], pa.int64()), pa.array([row[3] for row in rows], pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets), links)]


ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "links": "array<struct<a: int, b: int, n: long>>"}


def align_tokens(docs: DataFrame, byte_pairs_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the columns of ``ALIGNED`` for every text, encoded with a space before it.

    ``groups`` lists the ids between shared ends, such as ``464|278;1,2|3``; ``links``
    holds each linked pair of ids once, with the number of its links.  Texts that are null
    or empty, or that either vocabulary does not give back byte by byte, have no tokens.
    Rows are aligned one by one, repeated ones alike.
    """
    with open(byte_pairs_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bridge = Bridge(BytePairs(shared.value[0]), WordPieces(shared.value[1]))
        for batch in batches:
            texts, start = batch.column(1).to_pylist(), 0
            while start < len(texts):
                stop, held = start + 1, len(texts[start] or "")
                while stop < len(texts) and held + len(texts[stop] or "") <= _BLOCK_CHARS:
                    held += len(texts[stop] or "")
                    stop += 1
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *bridge.block(texts[start:stop])], names=[id_col, *ALIGNED])
                start = stop

    rows = docs.select(F.col(id_col), F.col(text_col))
    schema = ", ".join(f"{name} {kind}" for name, kind in ALIGNED.items())
    return rows.mapInArrow(align, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {schema}")


def weigh_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair counts as often as it is linked in the whole corpus.  ``count_sum`` adds this up
    over the links of a row; ``n_best`` are its links to the partner that their second id has
    most often, ties included.  Other columns are kept.
    """
    folder = new_work_dir(aligned.sparkSession, "links")
    saved = aligned.withColumn("_row", F.monotonically_increasing_id())
    saved.write.parquet(f"{folder}/rows")
    rows = aligned.sparkSession.read.schema(saved.schema).parquet(f"{folder}/rows")
    links = rows.select("_row", F.inline("links")).select("_row", F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b")).alias("pair"), "b", "n")

    links.groupBy("pair", "b").agg(F.sum("n").alias("count")).write.parquet(f"{folder}/counts")
    counts = aligned.sparkSession.read.schema("pair long, b int, count long").parquet(f"{folder}/counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    strength = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    links = links.select("_row", "pair", "n")
    if counts.count() <= broadcast_pairs:
        weighed = links.join(F.broadcast(strength), "pair")
    else:
        weighed = salted_join(links, strength, ["pair"], ["_row"])
    sums = weighed.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
