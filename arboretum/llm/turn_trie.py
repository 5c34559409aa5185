"""Prefix tries of conversations: which openings they share, how often, and what sharing them would save.

A conversation is a sequence of turns, and every distinct beginning of one is a node. Conversations
are dealt out in the order of their turns, so that those with a common beginning lie together. Each
run of neighbours is a shard: its turns get dense ids, its sequences are packed into a double array
(BASE and CHECK), and walking that array gives its nodes. Only the first and the last
conversation of a shard can have nodes in common with other shards; those few nodes are merged
afterwards, in the same order, with no more than one path in memory.

A conversation is the smallest unit of work: a task holds 20 bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboretum.llm.workers import prepare
from arboretum.session import run_dir

# Turns that one double array holds; only a single longer conversation makes a larger one.
TURNS_PER_SHARD = 500_000

_WORD = r"[^\x20\x09-\x0D]+"
_NOBODY = hashlib.sha256(b"").hexdigest()
_NODES = pa.schema([
    ("open", pa.bool_()), ("shard", pa.int64()), ("position", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("n_words", pa.int64()), ("ends", pa.string())])
_NODES_SQL = ("open boolean, shard long, position long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
              "n_convs long, n_children long, n_leaves long, saved_tokens long, n_words long, ends string")
_MERGED_SQL = ("node binary, parent binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends string")


class DoubleArray:
    """A trie in two arrays: the child of slot s by id c is slot t = base[s] + c, if check[t] is s. The root is slot 0."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(16, np.int64), np.full(16, -1, np.int64)
        self.check[0] = 0
        self.size = self.used = 1  # slots up to the last one taken, and slots taken

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
        self.size = max(self.size, size)

    def _take(self, slots: np.ndarray, parents: np.ndarray, ids: np.ndarray) -> None:
        self._grow(int(slots.max()) + 1)
        self.check[slots], self.base[parents] = parents, slots - ids
        self.used += len(slots)

    def _gaps(self, most: int, start: int = 0) -> np.ndarray:
        return start + np.flatnonzero(self.check[start:self.size] < 0)[:most] if self.used < self.size else np.empty(0, np.int64)

    def add(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Give every parent its children. Pairs are distinct, those of one parent stand together, and no parent has any yet.

        Parents with several children come first, each where all of them fit; single children then fill the gaps.
        """
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.concatenate([first, [len(parents)]]))
        for a, n in zip(first[sizes > 1], sizes[sizes > 1], strict=True):
            own = ids[a:a + n]
            offsets = own - own.min()
            slots = self.size + offsets
            for gap in self._gaps(16, max(0, self.size - 4096)):
                at = gap + offsets
                if at[at < self.size].size == 0 or (self.check[at[at < self.size]] < 0).all():
                    slots = at
                    break
            self._take(slots, parents[a:a + n], own)
        alone = first[sizes == 1]
        if len(alone):
            gaps = self._gaps(len(alone))
            slots = np.concatenate([gaps, self.size + np.arange(len(alone) - len(gaps))])
            self._take(slots, parents[alone], ids[alone])

    def step(self, slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The child of each slot by each id; -1 where there is none."""
        at = self.base[slots] + ids
        inside = (at > 0) & (at < self.size)
        return np.where(inside & (self.check[np.where(inside, at, 0)] == slots), at, -1)


def _dense_ids(turns: pa.Array, depths: np.ndarray) -> np.ndarray:
    """Ids of turns from 0 on, in the order in which the levels of the trie meet them, so that siblings get close ids."""
    order = np.argsort(depths, kind="stable")
    ids = np.empty(len(order), np.int64)
    ids[order] = pc.dictionary_encode(turns.take(pa.array(order))).indices.to_numpy()
    return ids


def _shard(conv_ids: np.ndarray, offsets: np.ndarray, turns: pa.Array, words: np.ndarray, shard: int) -> pa.Table:
    """The nodes of conversations in the order of their turns: conversation i has turns offsets[i] to offsets[i + 1].

    Nodes on the path of the first and the last conversation are open: other shards may know more of them. Their figures
    leave out what open children add, and ends lists the ids themselves.
    """
    n, lengths = len(conv_ids), np.diff(offsets)
    depths = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    ids = _dense_ids(turns, depths)
    trie, levels, at = DoubleArray(), [], np.empty(len(ids), np.int64)
    state, active = np.zeros(n, np.int64), np.arange(n)
    for depth in count():
        active = active[lengths[active] > depth]
        if not len(active):
            break
        where = offsets[active] + depth
        slots, own = state[active], ids[where]
        new = np.concatenate([[True], (slots[1:] != slots[:-1]) | (own[1:] != own[:-1])])
        trie.add(slots[new], own[new])
        at[where] = state[active] = trie.step(slots, own)
        levels.append(at[where[new]])

    size, parent = trie.size, trie.check[:trie.size]
    n_convs = np.bincount(at, minlength=size)
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, at, np.repeat(conv_ids, lengths))
    n_convs[0], smallest[0] = n, conv_ids.min()
    n_words, depth_of = np.zeros(size, np.int64), np.zeros(size, np.int64)
    n_words[at], depth_of[at] = words, depths + 1
    opened = np.zeros(size, bool)
    opened[0] = opened[at[:offsets[1]]] = opened[at[offsets[-2]:]] = True

    leaves, saved, children = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    for slots in reversed(levels):
        slots = slots[~opened[slots]]
        leaves[slots] = np.where(children[slots] == 0, 1, leaves[slots])
        saved[slots] += (n_convs[slots] - 1) * n_words[slots]
        for total, part in ((children, 1), (leaves, leaves[slots]), (saved, saved[slots])):
            np.add.at(total, parent[slots], part)

    runs = np.concatenate([np.flatnonzero(np.concatenate([[True], state[1:] != state[:-1]])), [n]])
    text = [str(c) for c in conv_ids.tolist()]
    ends = {int(state[a]): ",".join(text[a:b]) for a, b in zip(runs[:-1], runs[1:], strict=True)}

    prefix = {0: b""}  # digests of the open nodes, the first conversation's before those that only the last one has
    for where in (*range(offsets[1]), *range(offsets[-2], offsets[-1])):
        if (slot := int(at[where])) not in prefix:
            prefix[slot] = hashlib.md5(prefix[int(parent[slot])] + turns[where].as_py()).digest()
    path = list(prefix)
    closed = np.flatnonzero((parent >= 0) & ~opened)
    slots = np.concatenate([np.array(path, np.int64), closed])
    is_open, up = opened[slots], parent[slots]
    known = ~is_open & ~opened[up]  # the parent's smallest conversation is final too
    sha = {s: hashlib.sha256(e.encode()).hexdigest() for s, e in ends.items() if not opened[s]}
    return pa.table([
        pa.array(is_open), pa.array(np.full(len(slots), shard)), pa.array(np.arange(len(slots))),
        pa.array([prefix[s] for s in path] + [None] * len(closed), pa.binary()),
        pa.array([None if s == 0 or k else prefix[p] for s, p, k in zip(slots.tolist(), up.tolist(), known.tolist(), strict=True)], pa.binary()),
        pa.array(smallest[slots]), pa.array(depth_of[slots]), pa.array(smallest[up], mask=~known),
        pa.array(n_convs[slots]), pa.array(children[slots]), pa.array(leaves[slots]), pa.array(saved[slots]), pa.array(n_words[slots]),
        pa.array([ends.get(s) for s in path] + [sha.get(s, _NOBODY) for s in closed.tolist()], pa.string())], schema=_NODES)


def _shards(batches: Iterator[pa.RecordBatch], turns_per_shard: int) -> Iterator[pa.RecordBatch]:
    """Cut a partition's conversations, which come in order, into shards and yield their nodes."""
    partition, number = TaskContext.get().partitionId(), count()

    def pack(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        turns, words = (rows[name].combine_chunks() for name in ("keys", "words"))
        offsets = turns.offsets.to_numpy().astype(np.int64)
        yield from _shard(rows["conv_id"].to_numpy(), offsets - offsets[0], turns.flatten(), words.flatten().to_numpy(),
                          (partition << 32) + next(number)).to_batches(max_chunksize=50_000)

    waiting, size = [], 0
    for batch in batches:
        start, ends = 0, np.cumsum(pc.list_value_length(batch.column("keys")).to_numpy() + 1)
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(batch.num_rows, max(start + 1, int(np.searchsorted(ends, before + turns_per_shard - size, "right"))))
            waiting.append(batch.slice(start, stop - start))
            size += ends[stop - 1] - before
            start = stop
            if start < batch.num_rows or size >= turns_per_shard:
                yield from pack(waiting)
                waiting, size = [], 0
    if waiting:
        yield from pack(waiting)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the shards know of their open nodes, which come in the order of the conversations.

    Once a path leaves a node it never returns, so the nodes of one path are all that is kept.
    """
    path: list[dict] = []
    done: list[dict] = []

    def close() -> None:
        node = path.pop()
        if node["n_children"] == 0:
            node["n_leaves"] = 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_words"]
        if path:
            path[-1]["n_children"] += 1
            path[-1]["n_leaves"] += node["n_leaves"]
            path[-1]["saved_tokens"] += node["saved_tokens"]
        node["ends"] = node.pop("sha").hexdigest()
        done.append(node)

    def flush() -> pa.RecordBatch:
        names = [part.split()[0] for part in _MERGED_SQL.split(", ")]
        out = pa.RecordBatch.from_pylist([{k: node[k] for k in names} for node in done], pa.schema([_NODES.field(k) for k in names]))
        done.clear()
        return out

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth < len(path) and path[depth]["node"] != row["node"]:
                while len(path) > depth:
                    close()
            if depth == len(path):
                path.append(row | {"sha": hashlib.sha256(), "listed": False})
            else:
                known = path[depth]
                known["conv_id"] = min(known["conv_id"], row["conv_id"])
                for k in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    known[k] += row[k]
            if row["ends"]:
                path[depth]["sha"].update((("," if path[depth]["listed"] else "") + row["ends"]).encode())
                path[depth]["listed"] = True
        if len(done) >= 10_000:
            yield flush()
    while path:
        close()
    if done:
        yield flush()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and turns, an array of (key, n_words): each conversation's turns in order, texts replaced by digests.

    conversations has conv_id, turn, role and text, and may have other columns. A NULL turn comes first, turns of one number
    are ordered by their digests, and a NULL role or text is empty. Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("key"),
                    F.regexp_count(text, F.lit(_WORD)).alias("n_words"))
    return (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.transform("t", lambda t: F.struct(t["key"].alias("key"), t["n_words"].alias("n_words"))).alias("turns")))


def prefix_nodes(sequences: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row for each distinct beginning of the conversations in sequences, as turn_sequences returns them.

    conv_id is the smallest conversation with this beginning, depth its number of turns, parent_conv_id the conv_id of the
    beginning one turn shorter (NULL for the root, which has no turns). n_convs counts the conversations, n_children the
    beginnings one turn longer, n_leaves those below that nothing continues, this one included. saved_tokens is the number of
    words that need not be processed again if every beginning is processed once. ends_sha256 is the SHA-256 of the ids, joined by
    commas in ascending order, of the conversations that end here. A conversation without turns ends at the root; an empty table
    has no nodes. Each conv_id must stand once.
    """
    spark = sequences.sparkSession
    prepare(spark)
    folder = run_dir(spark, "turn_trie")
    ordered = (sequences.select("conv_id", F.transform("turns", lambda t: t["key"]).alias("keys"), F.transform("turns", lambda t: t["n_words"]).alias("words"))
               .repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id"))
    ordered.mapInArrow(lambda batches: _shards(batches, turns_per_shard), _NODES_SQL).write.partitionBy("open").parquet(f"{folder}/nodes")
    nodes = spark.read.schema(_NODES_SQL).parquet(f"{folder}/nodes")
    # A shard has no more open nodes than twice the turns of a conversation, so one task can merge them in order.
    opened = nodes.where("open").repartition(1).sortWithinPartitions("shard", "position")
    opened.mapInArrow(_merge, _MERGED_SQL).write.parquet(f"{folder}/merged")
    merged = spark.read.schema(_MERGED_SQL).parquet(f"{folder}/merged")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    closed = nodes.where("not open")
    below = closed.where("parent is not null").select(*merged.columns[1:]).unionByName(merged.drop("node"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return closed.where("parent is null").select(*columns).unionByName(below.join(parents, "parent", "left").select(*columns))
