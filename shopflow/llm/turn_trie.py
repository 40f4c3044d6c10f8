"""The prefix trie of conversations: which openings they share, and what caching them would save.

Conversations are sorted by their turns and dealt into shards of neighbours,
so that nearly every subtree lies in one shard. A shard keeps its trie as
balanced parentheses. Where a node's parenthesis closes delimits its subtree,
and all figures of a subtree are differences of running totals.

Only the nodes on the paths to a shard's first and last conversation (its
spines) can go on in other shards. Their parts are added up, and the same
structure is built once more over them alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import stored

KEY_BYTES = 16
_WORDS = r"[^\x20\x09-\x0D]+"
_EMPTY_HASH = hashlib.sha256().hexdigest()

FIGURES = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: `key` is set on spine nodes, `parent_key` on them and their children; `ends` are the members that end at a spine node.
NODES = f"{FIGURES}, ends_sha256 string, parent_conv_id long, key binary, parent_key binary, words long, ends string, shard int, number long"


class Parentheses:
    """A tree in preorder as balanced parentheses, with the least excess of every block of them.

    The excess is the number of open parentheses up to a place. A node closes
    where it first falls below the excess at its opening, so whole blocks are
    passed over by their least excess, many nodes at a time.
    """

    BLOCK = 32

    def __init__(self, depths: np.ndarray) -> None:
        n = len(depths)
        closed_before = np.concatenate(([0], depths[:-1] - depths[1:] + 1)).astype(np.int64)
        self.opens = np.arange(n) + np.cumsum(closed_before)
        steps = np.full(-(-2 * n // self.BLOCK) * self.BLOCK, -1, np.int64)
        steps[self.opens] = 1
        self.excess = np.cumsum(steps).reshape(-1, self.BLOCK)
        self.is_leaf = np.append(closed_before[1:] > 0, True)[:n]
        self.levels = [self.excess.min(axis=1)]  # each further level has the least of every two blocks
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.minimum.reduceat(below, np.arange(0, len(below), 2)))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Places where the parentheses opened at `opens` close."""
        flat, places = self.excess.ravel(), np.arange(self.BLOCK)
        target, block = flat[opens] - 1, opens // self.BLOCK
        own = (self.excess[block] <= target[:, None]) & (places > (opens % self.BLOCK)[:, None])
        at, level = block.copy(), np.zeros(len(opens), np.int64)
        going = np.flatnonzero(~own.any(axis=1))
        climbing, up = going, 0
        while len(climbing):  # to the next block on the right whose least excess is low enough
            nxt = at[climbing] + 1
            least = self.levels[up]
            inside = nxt < len(least)
            hit = inside & (least[np.minimum(nxt, len(least) - 1)] <= target[climbing]) & (nxt % 2 == 1)
            at[climbing[hit]], level[climbing[hit]] = nxt[hit], up
            climbing = climbing[~hit]
            at[climbing] = at[climbing] // 2
            up += 1
        for down in range(int(level.max(initial=0)), 0, -1):  # and down to the first such block below it
            mine = going[level[going] == down]
            left = at[mine] * 2
            at[mine] = np.where(self.levels[down - 1][left] <= target[mine], left, left + 1)
            level[mine] = down - 1
        inner = self.excess[at] <= target[:, None]
        inner[at == block] &= own[at == block]
        return at * self.BLOCK + inner.argmax(axis=1)

    def subtree_ends(self) -> np.ndarray:
        """For each node, the number of the first node behind its subtree."""
        ends = [self.find_close(part) for part in np.array_split(self.opens, len(self.opens) // 65_536 + 1)]
        return np.arange(len(self.opens)) + (np.concatenate(ends) - self.opens + 1) // 2


def parents_of(depths: np.ndarray) -> np.ndarray:
    """For each node in preorder, the number of its parent; -1 for a root."""
    numbers, n = np.arange(len(depths)), len(depths) + 1
    keys = np.sort(depths * n + numbers)
    found = keys[np.maximum(0, np.searchsorted(keys, (depths - 1) * n + numbers) - 1)]
    return np.where(depths == depths[0], -1, found % n)


def within(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of `values` over all subtrees."""
    totals = np.concatenate(([0], np.cumsum(values)))
    return totals[ends] - totals[:-1]


def least_within(values: np.ndarray, depths: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Least of `values` over all subtrees, from the deepest nodes up."""
    least, order = values.copy(), np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[:-1]:
        np.minimum.at(least, parents[level], least[level])
    return least


def shared_lengths(paths: list[bytes]) -> np.ndarray:
    """Number of turns that each path shares with the one before it; -1 for the first."""
    shared = np.full(len(paths), -1, np.int64)
    for i in range(1, len(paths)):
        a, b = paths[i - 1], paths[i]
        if a == b:
            shared[i] = len(a) // KEY_BYTES
            continue
        low, high = 0, min(len(a), len(b)) // KEY_BYTES
        while low < high:
            middle = (low + high + 1) // 2
            if a[:middle * KEY_BYTES] == b[:middle * KEY_BYTES]:
                low = middle
            else:
                high = middle - 1
        shared[i] = low
    return shared


def _batch(columns: dict[str, object], n: int) -> pa.RecordBatch:
    """Rows of NODES; columns not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in NODES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields],
        names=[name for name, _ in fields])


def build_shard(conv_ids: np.ndarray, paths: list[bytes], words: list[np.ndarray], shard: int) -> pa.RecordBatch:
    """The trie of one shard's sorted conversations as rows of NODES."""
    lengths, shared = np.array([len(p) // KEY_BYTES for p in paths], np.int64), shared_lengths(paths)
    new = lengths - shared  # nodes that each conversation adds; the first one adds the root too
    ends_at = np.cumsum(new) - 1  # a conversation that adds no node equals the one before it
    n = int(ends_at[-1]) + 1
    owner = np.repeat(np.arange(len(paths)), new)
    depths = np.arange(n) - (ends_at - new + 1)[owner] + shared[owner] + 1
    weights = np.concatenate([np.concatenate(([0], w))[s + 1:] for w, s in zip(words, shared.tolist(), strict=True)])
    tree, parents = Parentheses(depths), parents_of(depths)
    subtree = tree.subtree_ends()
    n_convs = within(np.bincount(ends_at, minlength=n), subtree)
    first_end = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first_end, ends_at, conv_ids)
    least = least_within(first_end, depths, parents)

    spine = np.zeros(n, bool)
    spine[:lengths[0] + 1] = True
    _, last_of_depth = np.unique(depths[::-1], return_index=True)
    spine[n - 1 - last_of_depth[:lengths[-1] + 1]] = True
    complete = ~spine
    spines, below = np.flatnonzero(spine), np.flatnonzero(spine)[1:]
    n_children = np.bincount(parents[1:], minlength=n)
    n_leaves = within(np.where(complete, tree.is_leaf, 0), subtree)
    saved = within(np.where(complete, (n_convs - 1) * weights, 0), subtree)
    for figure, part in ((n_children, np.ones(n, np.int64)), (n_leaves, n_leaves.copy()), (saved, saved.copy())):
        np.subtract.at(figure, parents[below], part[below])  # leaves what hangs on a spine node itself

    keys: list[bytes | None] = [None] * n
    for i in spines.tolist():
        c, d = int(owner[i]), int(depths[i])
        keys[i] = hashlib.md5(keys[parents[i]] + paths[c][(d - 1) * KEY_BYTES:d * KEY_BYTES]).digest() if i else b""
    parent_keys = [keys[p] if p >= 0 else None for p in parents.tolist()]
    hashes, ends = [_EMPTY_HASH] * n, [None] * n
    for node, members in groupby(zip(ends_at.tolist(), conv_ids.tolist(), strict=True), itemgetter(0)):
        text = ",".join(str(c) for _, c in members)
        if spine[node]:
            ends[node] = text
        else:
            hashes[node] = hashlib.sha256(text.encode()).hexdigest()
    parent_least = np.where(parents >= 0, least[parents], 0)
    return _batch({
        "conv_id": least, "depth": depths, "n_convs": n_convs, "n_children": n_children, "n_leaves": n_leaves,
        "saved_tokens": saved, "ends_sha256": hashes, "parent_conv_id": parent_least, "key": keys, "parent_key": parent_keys,
        "words": weights, "ends": ends, "shard": np.full(n, shard, np.int32), "number": np.arange(n)}, n)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_ids, paths, words = [], [], []
    for batch in batches:
        conv_ids.append(batch.column("conv_id").to_numpy())
        paths += batch.column("path").to_pylist()
        words += [np.frombuffer(w.as_buffer(), ">u4").astype(np.int64) for w in batch.column("words")]
    if paths:
        yield build_shard(np.concatenate(conv_ids), paths, words, TaskContext.get().partitionId())


def _join_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spine nodes in preorder, with their parts added up -> their figures."""
    rows = pa.Table.from_batches(list(batches)).to_pydict()
    n = len(rows["depth"])
    if not n:
        return
    depths, n_convs, words, conv_ids = (np.array(rows[c], np.int64) for c in ("depth", "n_convs", "words", "conv_id"))
    tree, parents = Parentheses(depths), parents_of(depths)
    subtree = tree.subtree_ends()
    n_children = np.array(rows["n_children"], np.int64) + np.bincount(parents[1:], minlength=n)
    yield _batch({
        "conv_id": conv_ids, "depth": depths, "n_convs": n_convs, "n_children": n_children,
        "n_leaves": within(np.array(rows["n_leaves"], np.int64) + (n_children == 0), subtree),
        "saved_tokens": within(np.array(rows["saved_tokens"], np.int64) + (n_convs - 1) * words, subtree),
        "parent_conv_id": pa.array(np.where(parents >= 0, conv_ids[parents], 0), mask=parents < 0),
        "key": rows["key"]}, n)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and shard -> one hash per key, however many members end there."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    key, state = None, None
    for batch in batches:
        for own, text in zip(batch.column("key").to_pylist(), batch.column("ends"), strict=True):
            if state is not None and own == key:
                state.update(b",")
            else:
                if state is not None:
                    yield done()
                key, state = own, hashlib.sha256()
            state.update(text.as_buffer())
    if state is not None:
        yield done()


def turn_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, `path` (a 16-byte digest per turn) and `words` (4 bytes per turn)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    n_words = F.lpad(F.hex(F.regexp_count(text, F.lit(_WORDS))), 8, "0")
    turn = F.struct(F.col("turn").alias("turn"), digest.alias("digest"), n_words.alias("n_words"))
    paths = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                     F.unhex(F.array_join("turns.n_words", "")).alias("words")))
    if members is None:
        return paths
    empty = F.lit(b"").cast("binary")
    return (members.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(paths, "conv_id", "left")
            .select("conv_id", F.coalesce("path", empty).alias("path"), F.coalesce("words", empty).alias("words")))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in `turns` (conv_id, turn, role, text).

    An opening is the first `depth` turns of a conversation, each with role and
    text; the one of no turns is the root. Its members are the conversations
    that start with it.

    Returns conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (openings in the subtree that
    nothing continues), saved_tokens (words of last turns in the subtree that
    would not have to be read again if every opening were read once) and
    ends_sha256 (hash of the comma-joined ids of the members that end here).

    Args:
        turns: a missing turn number sorts first; turns with equal numbers are
            ordered by a digest of role and text. A missing role or text is
            empty. Repeated rows are turns of their own. Other columns are not read.
        members: ids of all conversations, for those that have no turns; by
            default only those in `turns` count.

    Without conversations the result is empty. A conversation is held as 20
    bytes per turn in one row. Rows without a conv_id are left out.
    """
    paths = stored(turn_paths(turns, members).filter("conv_id IS NOT NULL"), "turn-paths")
    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(shards.mapInArrow(_build_shards, NODES), "trie-nodes")

    parts = nodes.filter("key IS NOT NULL")
    joined = parts.groupBy("key").agg(
        F.min(F.struct("shard", "number")).alias("first"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # At most two conversations' nodes per shard, so one task holds them all.
    spines = joined.repartition(1).sortWithinPartitions("first").drop("first").mapInArrow(_join_spines, NODES)
    hashes = (parts.filter("ends IS NOT NULL").select("key", "shard", "ends")
              .repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    spines = stored(spines.drop("ends_sha256").join(hashes, "key", "left")
                    .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY_HASH))), "trie-spines")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    complete = nodes.filter("key IS NULL")
    below_spine = complete.filter("parent_key IS NOT NULL").drop("parent_conv_id").join(
        spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    return (complete.filter("parent_key IS NULL").select(columns)
            .union(below_spine.select(columns)).union(spines.select(columns)))
