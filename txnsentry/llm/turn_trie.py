"""The trie of all conversations: what they share from their start, and what storing it once saves.

A node is a distinct sequence of first turns.  Turns become 16-byte ids and equal
conversations one weighted row.  Rows are cut into range shards of bounded size.  A
shard is a matrix of turn ids, padded after the last turn and sorted; a row starts a
node at every depth from the first turn in which it differs from the row before.  All
figures of a node are sums over its rows, so one reduction per depth gives them.

Only nodes on the first or last row of a shard can go on in another one.  Their parts
are added up, and corrected for what two neighbouring shards both counted as new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.session import new_work_dir

SHARD_TURNS = 500_000              # turns of different conversations that one task holds
_ID = 16                           # bytes of a turn's id
_WIDTH = 16                        # columns of the matrix looked at together, so one long conversation does not widen all rows
_RANGE_TURNS = 64                  # turns by which shards are cut; later ones only order rows inside a shard

_PART = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
         "end binary, node binary, parent binary")
_EDGE = "first binary, chars array<int>, last binary"


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _path(sequence: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes that a conversation passes, down to ``depth``."""
    running, keys = hashlib.md5(), []
    for at in range(depth + 1):
        keys.append(running.digest())
        running.update(sequence[at * _ID:(at + 1) * _ID])
    return keys


class _Shard:
    """Distinct conversations as a padded matrix of turn ids, of which only a few columns exist at a time."""

    def __init__(self, sequences: list[bytes]):
        self.lengths = np.array([len(s) // _ID for s in sequences])
        self.begins = np.cumsum(self.lengths) - self.lengths
        # S16 pads with zero bytes, which cannot make two ids of 16 bytes equal.
        self.codes = np.unique(np.frombuffer(b"".join(sequences), dtype=f"S{_ID}"), return_inverse=True)[1].ravel() + 1
        self.order = self._sort()
        self.lengths, self.begins = self.lengths[self.order], self.begins[self.order]
        self.shared = self._shared()

    def _columns(self, rows: np.ndarray, start: int) -> np.ndarray:
        at = np.arange(start, start + _WIDTH)
        inside = at < self.lengths[rows, None]
        return np.where(inside, self.codes[np.where(inside, self.begins[rows, None] + at, 0)], 0)

    def _sort(self) -> np.ndarray:
        by_length = np.argsort(self.lengths, kind="stable")
        steps = np.arange(0, self.lengths.max() + _WIDTH, _WIDTH)
        cuts = np.searchsorted(self.lengths[by_length], steps, side="right")
        order = np.empty(0, dtype=np.int64)
        for i in range(len(steps) - 2, -1, -1):     # from the last columns to the first; a stable sort keeps what they decided
            rows = np.concatenate([by_length[cuts[i]:cuts[i + 1]], order])
            order = rows[np.lexsort(self._columns(rows, steps[i]).T[::-1])]
        return np.concatenate([by_length[:cuts[0]], order])

    def _shared(self) -> np.ndarray:
        """Turns that each row shares with the row before it."""
        shared, differs = np.zeros(len(self.order), dtype=np.int64), np.zeros(len(self.order), dtype=bool)
        rows, start = np.flatnonzero(self.lengths > 0), 0
        while len(rows):
            ids = self._columns(rows, start)
            changed = np.ones(ids.shape, dtype=bool)
            next_to = np.flatnonzero(np.diff(rows) == 1) + 1
            changed[next_to] = ids[next_to] != ids[next_to - 1]
            changed[:, 0] |= differs[rows]
            changed = np.logical_or.accumulate(changed, axis=1)
            differs[rows] = changed[:, -1]
            shared[rows] += (~changed).sum(axis=1)
            start += _WIDTH
            rows = rows[self.lengths[rows] > start]
        return shared


def _nodes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of one shard, level by level, and a last row with its edges."""
    rows = [b for b in batches if len(b)]
    if not rows:
        return
    rows = pd.concat(rows, ignore_index=True)
    shard = _Shard(rows["sequence"].tolist())
    rows = rows.iloc[shard.order]
    lengths, shared = shard.lengths, shard.shared
    weights, firsts, ends = rows["n"].to_numpy(), rows["first_id"].to_numpy(), rows["end"].to_numpy()
    sizes = np.concatenate([*rows["chars"], [0]]).astype(np.int64)
    sums, offsets = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(lengths) - lengths
    until = lambda at, depth: sums[offsets[at] + depth] - sums[offsets[at]]
    leaf = np.append(shared[1:] < lengths[:-1], lengths[-1] > 0)
    edges = [_path(rows["sequence"].iloc[i], lengths[i]) for i in (0, -1)]

    at, above, on_edge = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64), np.full(len(rows), -1)
    for depth in range(lengths.max() + 1):
        at = at[lengths[at] >= depth]
        begins = np.flatnonzero(shared[at] < depth) if depth else np.array([0])
        total, kept = until(at, lengths[at]), max(depth - 1, 0)
        text = weights[at] * (total - until(at, kept)) - (total - until(at, np.maximum(kept, shared[at])))
        found = pd.DataFrame({
            "conv_id": np.minimum.reduceat(firsts[at], begins), "depth": depth,
            "parent_conv_id": pd.array(above[at[begins]], dtype="Int64") if depth else pd.array([None], dtype="Int64"),
            "n_convs": np.add.reduceat(weights[at], begins),
            "n_children": np.add.reduceat(((lengths[at] > depth) & (shared[at] <= depth)).astype(np.int64), begins),
            "n_leaves": np.add.reduceat(leaf[at].astype(np.int64), begins),
            "saved": np.add.reduceat(text, begins),
            "end": np.where(lengths[at[begins]] == depth, ends[at[begins]], None)})
        found["parent"] = [edges[e][depth - 1] if e >= 0 else None for e in on_edge[at[begins]]] if depth else None
        members = np.diff(np.append(begins, len(at)))
        edge = np.full(len(begins), -1)
        if at[-1] == len(rows) - 1:
            edge[-1] = 1
        if at[0] == 0:
            edge[0] = 0
        found["node"] = [edges[e][depth] if e >= 0 else None for e in edge]
        above[at], on_edge[at] = np.repeat(found["conv_id"].to_numpy(), members), np.repeat(edge, members)
        yield found.assign(first=None, chars=None, last=None)
    yield pd.DataFrame({"depth": [-1], "first": [rows["sequence"].iloc[0]], "chars": [rows["chars"].iloc[0]], "last": [rows["sequence"].iloc[-1]]}) \
        .reindex(columns=found.columns.tolist() + ["first", "chars", "last"])


def _seams(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What nodes that go on from one shard to the next have counted twice."""
    for batch in batches:
        for before, first, chars in zip(batch["before"], batch["first"], batch["chars"]):
            most = min(len(before), len(first)) // _ID
            shared = next((i for i in range(most) if before[i * _ID:(i + 1) * _ID] != first[i * _ID:(i + 1) * _ID]), most)
            sums = np.concatenate([[0], np.cumsum(np.asarray(chars[:shared], dtype=np.int64))])
            depth = np.arange(shared + 1)
            yield pd.DataFrame({
                "node": _path(first, shared), "depth": depth, "n_children": -(depth < shared).astype(np.int64),
                "n_leaves": -int(shared * _ID == len(before) > 0), "saved": sums[-1] - sums[np.maximum(depth - 1, 0)]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    Nodes: ``conv_id`` (the smallest that passes), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and ``end``, null unless
    conversations end there.  Leaves and saved code points are those of the subtree.
    Ends: ``conv_id``, ``end``.

    Ids are integers; rows without one belong to no conversation.  Turns are taken in
    order, null first, and equal numbers by a digest of their content; null role or text counts as empty.
    ``conversations`` may name conversations without turns, which end at the root.  One
    conversation's turn ids must fit in a task.  An empty table has no nodes.
    """
    folder = new_work_dir(turns.sparkSession, "trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat(F.char_length(role), F.lit(" "), role, text)).alias("key"),
                    F.char_length(text).alias("chars"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    sequence = F.unhex(F.array_join("said.key", ""))
    whole = _saved(whole.select("conv_id", sequence.alias("sequence"), F.col("said.chars").alias("chars"), F.unhex(F.md5(sequence)).alias("end")), f"{folder}/conversations")

    kinds = _saved(whole.groupBy("end").agg(
        F.first("sequence").alias("sequence"), F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first_id")), f"{folder}/kinds")
    shards = int(kinds.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // shard_turns + 1
    cut = kinds.repartitionByRange(shards, F.substring("sequence", 1, _RANGE_TURNS * _ID))
    found = _saved(cut.mapInPandas(_nodes, f"{_PART}, {_EDGE}"), f"{folder}/nodes")

    # One row for each shard.
    edges = found.where("depth < 0").select("first", "chars", F.lag("last").over(Window.orderBy("first")).alias("before")).where("before is not null")
    seams = edges.mapInPandas(_seams, "node binary, depth long, n_children long, n_leaves long, saved long")
    parts = found.where("depth >= 0").drop("first", "chars", "last")
    split = parts.where("node is not null").unionByName(seams, allowMissingColumns=True).groupBy("node", "depth").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], *[F.max(c).alias(c) for c in ("end", "parent")])
    split = _saved(split, f"{folder}/split")
    nodes = parts.where("node is null").unionByName(split)
    # Nodes below a split one take its smallest conversation from the whole of it.
    below = nodes.where("parent is not null").drop("parent_conv_id").join(
        split.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    nodes = nodes.where("parent is null").unionByName(below)
    leaves = F.greatest("n_leaves", F.lit(1))       # a root without children is its own leaf
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", leaves.alias("n_leaves"),
                        F.col("saved").alias("saved_tokens"), "end"), whole.select("conv_id", "end")


def _runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby("end", sort=False)["conv_id"].agg(first="min", ids=lambda ids: ",".join(map(str, ids))).reset_index()


def _digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    end, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["end"], batch["ids"]):
            if key == end:
                running.update(b",")
            else:
                done += [(end, running.hexdigest())] if running else []
                end, running = key, hashlib.sha256()
            running.update(ids.encode())
        yield pd.DataFrame(done, columns=["end", "sha256"])
    if running:
        yield pd.DataFrame({"end": [end], "sha256": [running.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """``end``, ``sha256``: digest of the comma-joined ids that end there, in ascending order.

    Ids are joined where they lie after sorting all of them; a node at which very many
    conversations end costs one row for each stretch of them.
    """
    runs = ends.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInPandas(_runs, "end binary, first long, ids string")
    return runs.repartition("end").sortWithinPartitions("end", "first").mapInPandas(_digests, "end binary, sha256 string")
