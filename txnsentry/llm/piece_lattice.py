"""Encoding texts as vocabulary pieces, with the N best segmentations, and decoding them.

The pieces that fit a text form a lattice; a segmentation is a path through it
and scores the sum of its pieces' log-probabilities.  Vocabularies built by merges
give a merge's place instead; merges are made in order of frequency, so the
probability falls with the place as that of words does with their rank.  No piece crosses from one word to the next, so
the lattice falls into one small lattice per word, and equal words are solved
once.  Best paths of many words are found together, by a forward Viterbi pass
over arrays.  Where further segmentations are wanted, an A* search runs backward
through a word's lattice; the forward scores tell it exactly what the rest of
the way costs, so paths come out in order of their score.

White space is kept: a space is written as U+2581, and one is added before the
text.  Characters without a piece become one piece per byte.  Decoding returns
exactly the text that was encoded.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txnsentry.llm.rolling import RunHasher

_SPACE, _MARK = " ", "▁"
_LITERAL_MARK = "\ud800"          # stands for a U+2581 of the text itself, which is not a space; no text or piece holds it
_AS_PIECES = {ord(_SPACE): _MARK, ord(_MARK): _LITERAL_MARK}
_BLOCK_CHARS = 4_000_000          # texts encoded together: bounds memory
_LATTICE_CELLS = 1_000_000        # edges of the lattices that are solved together: bounds memory
_NONE = -np.inf
_RANK_SHIFT = 2.7                 # of the Zipf-Mandelbrot law: the most frequent pieces are closer to each other than the law of Zipf has them


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores as they are, unless they are whole numbers from 0 down: places of merges."""
    if (scores != np.round(scores)).any() or (scores > 0).any():
        return scores
    weights = 1 / (_RANK_SHIFT - scores)
    return np.round(np.log(weights / weights.sum()) * 2**20) / 2**20     # sums of such fractions are exact, in any order


class Pieces:
    """A vocabulary with byte pieces, from the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        names = processor.id_to_piece(list(range(size)))
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if processor.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        own = [i for i in range(size) if not (
            processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        scores = _log_probabilities(np.array([processor.get_score(i) for i in own]))
        self.known = {names[i]: (score, i) for i, score in zip(own, scores.tolist())}
        self.longest = max(map(len, self.known))
        self.unknown = min(score for name, (score, _) in self.known.items() if len(name) == 1) - 10
        if any(re.search(f"[^{_MARK}]{_MARK}|\n.|.\n", name, re.S) for name in self.known):
            self.words = re.compile(".+", re.S)
        else:
            self.words = re.compile(r"\n| +[^ \n]*|[^ \n]+")
        self.raw = {i: name.replace(_MARK, _SPACE).encode() for name, (_, i) in self.known.items()}
        self.raw |= {i: bytes([value]) for value, i in self.bytes.items()}
        # The pieces by their hash, for lookups from arrays.
        self.hasher = RunHasher()
        hashed = sorted((int(self.hasher.every(self.hasher.sums(np.array([*map(ord, name)])), len(name))[0]), *entry)
                        for name, entry in self.known.items())
        self.keys = np.array([h for h, _, _ in hashed], dtype=np.uint64)
        self.scores = np.array([s for _, s, _ in hashed], dtype=np.float64)
        self.ids = np.array([i for _, _, i in hashed], dtype=np.int32)

    def byte_ids(self, character: str) -> list[int]:
        """Pieces of a character that has none of its own."""
        return [self.bytes[b] for b in (_MARK if character == _LITERAL_MARK else character).encode()]

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the spaces before it; none for an empty text."""
        return self.words.findall(_SPACE + text) if text else []

    def n_best(self, word: str, most: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``most`` best segmentations of a word with their scores, best first."""
        codes = word.translate(_AS_PIECES)
        forward = [0.0] + [_NONE] * len(codes)
        ending: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(codes) + 1)]
        for start in range(len(codes)):
            for end in range(start + 1, min(start + self.longest, len(codes)) + 1):
                score, found = self.known.get(codes[start:end], (0.0, -1))
                if found >= 0:
                    edge = start, score, (found,)
                elif end == start + 1:
                    edge = start, self.unknown, tuple(self.byte_ids(codes[start]))
                else:
                    continue
                ending[end].append(edge)
                forward[end] = max(forward[end], forward[start] + edge[1])
        # Backward from the end: the best way to finish a partial path is known, so none is opened in vain.
        order = count()
        heap = [(-forward[-1], len(codes), next(order), 0.0, None)]
        found_paths: list[tuple[float, tuple[int, ...]]] = []
        while heap and len(found_paths) < most:
            _, at, _, behind, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found_paths.append((behind, tuple(ids)))
                continue
            for start, score, ids_here in ending[at]:
                heapq.heappush(heap, (-(forward[start] + score + behind), start, next(order), score + behind, (ids_here, path)))
        return found_paths

    def best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentation of many words at once.

        Returns the pieces of all words in one array, their number per word, each
        word's score, and what its second-best segmentation scores less.
        """
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(sizes, kind="stable")
        scores, losses = np.zeros(len(words)), np.full(len(words), np.inf)
        lengths, parts = np.zeros(len(words), dtype=np.int64), []
        alike = np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(words) else []
        for group in (part for same in alike for part in self._portions(same, int(sizes[same[0]]))):
            size = int(sizes[group[0]])
            codes = np.frombuffer("".join([words[i] for i in group]).encode("utf-32-le"), dtype=np.uint32).copy()
            spaces, marks = codes == ord(_SPACE), codes == ord(_MARK)
            codes[spaces], codes[marks] = ord(_MARK), ord(_LITERAL_MARK)
            codes = codes.reshape(-1, size).T
            ids, scores[group], losses[group] = self._best_of_size(codes)
            taken = ids.T != -1
            lengths[group] = taken.sum(axis=1)
            parts.append(ids.T[taken])
        # From the order of sizes back to the order of the words.
        flat = np.concatenate(parts) if parts else np.empty(0, np.int32)
        begins = np.zeros(len(words), dtype=np.int64)
        begins[order] = np.cumsum(lengths[order]) - lengths[order]
        flat = flat[_ragged(begins, lengths)]
        return *self._with_bytes(flat, lengths), scores, losses

    def _portions(self, group: np.ndarray, size: int) -> list[np.ndarray]:
        """Words of one size in portions whose lattices have at most ``_LATTICE_CELLS`` cells together, or one word each."""
        most = max(1, _LATTICE_CELLS // (size * (min(self.longest, size) + 1)))
        return [group[start:start + most] for start in range(0, len(group), most)]

    def _best_of_size(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces by column (-1: none, below -1: a character's code), scores and losses of words of one size."""
        size, many = codes.shape
        longest, sums = min(self.longest, size), self.hasher.sums(codes)
        edge_score = np.full((longest + 1, size, many), _NONE)
        edge_id = np.empty((longest + 1, size, many), dtype=np.int32)
        for length in range(1, longest + 1):
            hashes = self.hasher.every(sums, length)
            place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = self.keys[place] == hashes
            starts = slice(0, size - length + 1)
            edge_score[length, starts] = np.where(hit, self.scores[place], self.unknown if length == 1 else _NONE)
            edge_id[length, starts] = np.where(hit, self.ids[place], -2 - codes[starts].astype(np.int32) if length == 1 else -1)
        forward = np.zeros((size + 1, many))
        step = np.zeros((size + 1, many), dtype=np.int64)
        for end in range(1, size + 1):
            ways = np.stack([forward[end - n] + edge_score[n, end - n] for n in range(1, min(longest, end) + 1)])
            step[end] = ways.argmax(axis=0) + 1
            forward[end] = ways.max(axis=0)
        backward = np.full((size + 1, many), 0.0)
        for start in range(size - 1, -1, -1):
            backward[start] = np.max([edge_score[n, start] + backward[start + n] for n in range(1, min(longest, size - start) + 1)], axis=0)
        ids = np.full((size, many), -1, dtype=np.int32)
        at, column = np.full(many, size), np.arange(many)
        while len(column):
            length = step[at, column]
            at = at - length
            ids[at, column] = edge_id[length, at, column]
            edge_score[length, at, column] = _NONE
            column, at = column[at > 0], at[at > 0]
        # Every other segmentation uses an edge off the best path; the best one through each edge is known.
        second = np.full(many, _NONE)
        for length in range(1, longest + 1):
            through = forward[:size - length + 1] + edge_score[length, :size - length + 1] + backward[length:]
            second = np.maximum(second, through.max(axis=0))
        return ids, forward[size], forward[size] - second

    def _with_bytes(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace codes of characters without a piece by their byte pieces."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, lengths
        codes, which = np.unique(ids[unknown], return_inverse=True)
        spelled = [self.byte_ids(chr(-2 - int(code))) for code in codes]
        sizes = np.array([len(s) for s in spelled])
        repeats = np.ones(len(ids), dtype=np.int64)
        repeats[unknown] = sizes[which]
        begins, out = np.cumsum(repeats) - repeats, np.repeat(ids, repeats)
        for k in range(4):
            has = sizes[which] > k
            out[begins[unknown[has]] + k] = np.array([s[k] if len(s) > k else 0 for s in spelled], dtype=np.int32)[which[has]]
        ends = np.concatenate([[0], np.cumsum(repeats)])
        word_ends = np.concatenate([[0], np.cumsum(lengths)])
        return out, np.diff(ends[word_ends])

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join([self.raw[i] for i in ids]).decode()[1:]


def _ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of runs that start at ``begins``, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _alternatives(pieces: Pieces, words: list[str], kinds: np.ndarray, offsets: np.ndarray, losses: np.ndarray,
                  best: np.ndarray, most: int, seen: dict) -> list[dict]:
    """The next ``most`` segmentations of a text, as changes to its best one.

    Only words whose second-best way is among the ``most`` cheapest can differ:
    any other change costs at least as much as each of those alone.
    """
    near = np.argpartition(losses, most - 1)[:most] if len(losses) > most else np.arange(len(losses))
    combined: list[tuple[float, tuple]] = [(0.0, ())]
    for word in near[np.isfinite(losses[near])]:
        start, stop = int(offsets[word]), int(offsets[word + 1])
        kind = int(kinds[word])
        if kind not in seen:
            own = tuple(best[start:stop].tolist())
            paths = pieces.n_best(words[kind], most + 1)
            top = paths[0][0]
            seen[kind] = [(top - score, ids) for score, ids in paths if ids != own][:most]
        changes = [(0.0, ())] + [(loss, ((start, stop - start, ids),)) for loss, ids in seen[kind]]
        combined = heapq.nsmallest(most + 1, ((a + b, x + y) for a, x in combined for b, y in changes), key=lambda c: c[0])
    return [{"loss": loss, "changes": [{"at": at, "replaced": replaced, "ids": list(ids)} for at, replaced, ids in sorted(changes)]}
            for loss, changes in combined if changes][:most]


ENCODED = pa.struct([
    ("ids", pa.list_(pa.int32())), ("score", pa.float64()),
    ("alternatives", pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([
        ("at", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])))])))])
ENCODED_DDL = ("ids array<int>, score double, alternatives array<struct<loss: double, "
               "changes: array<struct<at: int, replaced: int, ids: array<int>>>>>")


def encode_block(pieces: Pieces, texts: list[str | None], n_best: int) -> pa.StructArray:
    """Segmentations of some texts as an Arrow array of ``ENCODED``."""
    index: dict[str, int] = {}
    # Each text's words are let go once they are numbered.
    split = [np.array([index.setdefault(w, len(index)) for w in pieces.split(text or "")], dtype=np.int64) for text in texts]
    kinds = np.concatenate(split) if split else np.empty(0, np.int64)
    words = list(index)
    flat, lengths, scores, losses = pieces.best_paths(words)
    begins = np.cumsum(lengths) - lengths
    ids = flat[_ragged(begins[kinds], lengths[kinds])]
    word_ends = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
    piece_ends = np.concatenate([[0], np.cumsum(lengths[kinds])])
    totals = np.concatenate([[0.0], np.cumsum(scores[kinds])])
    others, seen = [], {}
    for first, last in zip(word_ends[:-1], word_ends[1:]):
        own = kinds[first:last]
        others.append(_alternatives(pieces, words, own, piece_ends[first:last + 1] - piece_ends[first], losses[own],
                                    ids[piece_ends[first]:piece_ends[last]], n_best - 1, seen) if n_best > 1 else [])
    offsets = pa.array(piece_ends[word_ends].astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(totals[word_ends[1:]] - totals[word_ends[:-1]]),
         pa.array(others, ENCODED.field("alternatives").type)], fields=list(ENCODED))


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", n_best: int = 1) -> DataFrame:
    """Pieces of every text: ``id_col``, ``ids``, ``score`` and ``alternatives``.

    ``alternatives`` holds the next ``n_best - 1`` segmentations, best first, as
    changes to ``ids`` (put ``ids`` of a change in place of ``replaced`` pieces from
    ``at``) and with what each scores less; texts with fewer ways have fewer.  Null
    and empty texts have no pieces.  Rows are encoded one by one, repeated ones alike.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            # Only the texts of one block become Python strings at a time.
            sizes, start = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist(), 0
            while start < len(sizes):
                stop, held = start, 0
                while stop < len(sizes) and (stop == start or held + sizes[stop] <= _BLOCK_CHARS):
                    held += sizes[stop]
                    stop += 1
                found = encode_block(pieces, batch.column(1).slice(start, stop - start).to_pylist(), n_best)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), *found.flatten()], names=[id_col, *(f.name for f in ENCODED)])
                start = stop

    ids = docs.select(F.col(id_col), F.col(text_col))
    return ids.mapInArrow(encode, f"`{id_col}` {ids.schema[0].dataType.simpleString()}, {ENCODED_DDL}")


def decode_ids(docs: DataFrame, model_file: str, ids: str = "ids") -> Column:
    """The text of a column of piece ids; empty for null and for no pieces."""
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        pieces = Pieces(shared.value)
        return pd.Series([pieces.decode(() if row is None else row.tolist()) for row in column], dtype=object)

    return decode(F.col(ids))
