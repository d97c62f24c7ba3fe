"""Document quality by the votes of similar labelled documents.

Texts become term vectors: hashed runs of three bytes, and how often runs of
eight bytes come again.  Term weights use document frequencies of the whole
corpus.  A latent-semantic basis, fitted on a bounded sample of labelled
documents, turns them into short vectors.  The labelled ones are broadcast; each
document is compared with all of them by exact cosine products in blocks, and
its nearest neighbours vote with their label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = 1024            # buckets for runs of three bytes
REPEATS = 16            # levels of repetition, each a term of its own
LABELLED_ROWS = 6000    # labelled documents that are learnt from, at most
DIMENSIONS = 64
NEIGHBOURS = 15
_BLOCK = 256            # documents compared at once
_PIECE = 1 << 20        # bytes of a text counted at once


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the terms of one text; all zero for null and for fewer than three bytes."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.zeros(TERMS + REPEATS, dtype=np.float32)
    runs = distinct = 0
    for start in range(0, len(data) - 2, _PIECE):
        part = data[start:start + _PIECE + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(0x01000193) ^ part[1:-1]) * np.uint32(0x01000193) ^ part[2:]
        mixed *= np.uint32(0x9E3779B1)
        counts[:TERMS] += np.bincount(mixed >> np.uint32(22), minlength=TERMS)
        if len(part) >= 10:
            eights = np.lib.stride_tricks.as_strided(data[start:], (len(part) - 9, 8), (1, 1))
            eights = np.ascontiguousarray(eights).view(np.uint64)
            runs += len(eights)
            distinct += len(np.unique(eights))
    if runs:
        # The level stands for the share of runs seen before; its count follows the text's length.
        counts[TERMS + min(REPEATS - 1, int(REPEATS * (1 - distinct / runs)))] = runs
    return counts


def _frequencies(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that hold each term, summed within a partition; their number goes under the term -1."""
    seen, documents = np.zeros(TERMS + REPEATS, dtype=np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += term_counts(text) > 0
        documents += len(batch)
    yield pd.DataFrame({"term": np.arange(-1, len(seen)), "documents": np.append(documents, seen)})


@dataclass(frozen=True)
class QualityModel:
    """Term weights, latent basis, and unit vectors and labels of the labelled documents."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit latent vectors of rows of term counts; zero for rows without terms."""
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.basis)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours' votes; among all labels where nothing is similar."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        most = min(NEIGHBOURS, near.shape[1])
        places = np.argpartition(-near, most - 1, axis=1)[:, :most]
        votes = np.maximum(np.take_along_axis(near, places, axis=1), 0).astype(np.float64) ** 4
        total = votes.sum(axis=1)
        shares = (votes * self.labels[places]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, shares, self.labels.mean()), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(length > 0, length, 1)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Learn from at most ``labelled_rows`` labelled documents, chosen by a hash of their id.

    Term frequencies are counted over all of ``docs``.  Labels that are null, and
    those without a document, teach nothing; without any label the scores are 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(labelled_rows)
    counted = texts.select("text").mapInPandas(_frequencies, "term int, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents")).toPandas().set_index("term")["documents"].reindex(range(-1, TERMS + REPEATS), fill_value=0)
    weights = np.log((1 + counted.loc[-1]) / (1 + counted.loc[0:].to_numpy())).astype(np.float32) + 1

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return column.map(lambda text: term_counts(text).tobytes())

    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", packed(F.coalesce("text", F.lit(""))).alias("counts")) \
        .limit(2 * labelled_rows).toPandas().sort_values(["id", "counts"]).drop_duplicates("id")
    if rows.empty:
        none = np.zeros((TERMS + REPEATS, 1), np.float32)
        return QualityModel(weights, none, none[:0], np.zeros(0))
    terms = _unit(np.log1p(np.frombuffer(b"".join(rows["counts"]), dtype=np.float32).reshape(len(rows), -1)) * weights)
    _, axes = np.linalg.eigh(terms.T @ terms)
    basis = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS], dtype=np.float32)
    return QualityModel(weights, basis, _unit(terms @ basis), rows["label"].to_numpy(dtype=np.float64))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Quality of a text column, from 0 to 1; null and empty texts get the share of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.score(np.stack([term_counts(t) for t in texts[i:i + _BLOCK]])) for i in range(0, len(texts), _BLOCK)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(F.col(text))
