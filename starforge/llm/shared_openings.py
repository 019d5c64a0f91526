"""Conversations that begin alike, as a tree of their turns, and what sharing them saves.

Conversations are put in order of their turns and divided into shards. A shard
writes its tree as balanced parentheses, in which a subtree lies between a
parenthesis and its partner: so leaves are counted by rank, and members and
savings are differences of running totals. Only the first and the last path of
a shard can go on in its neighbours. These spines are merged at the end.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import bounded_broadcast, checkpointed

# Turns in the tree of one task, each a digest and a few numbers there: some 100 bytes.
SHARD_TURNS = 500_000
_DIGEST = 16
_NO_MEMBERS = sha256(b"").hexdigest()


class Parentheses:
    """Balanced parentheses with the smallest excess (opened minus closed) of every block, and of pairs of blocks upwards."""

    BLOCK = 64

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
        blocks = 1 << (max(1, -(-len(opens) // self.BLOCK)) - 1).bit_length()
        padded = np.full(blocks * self.BLOCK, np.iinfo(np.int32).max, np.int32)
        padded[:len(opens)] = self.excess
        levels = [padded.reshape(-1, self.BLOCK).min(axis=1)]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        self.least = np.concatenate(levels)
        self.level_start = np.cumsum([0, *map(len, levels[:-1])])

    def _scan(self, place: np.ndarray, goal: np.ndarray, found: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Look for the goals from ``place`` to the end of its block; returns those of ``which`` that aren't there."""
        missed = []
        while len(which):
            here = self.excess[place] == goal[which]
            found[which[here]] = place[here]
            place, which = place[~here] + 1, which[~here]
            over = (place % self.BLOCK == 0) | (place >= len(self.excess))
            missed.append(which[over])
            place, which = place[~over], which[~over]
        return np.concatenate(missed) if missed else which

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Places of the partners of the opening parentheses at ``at``."""
        goal, found = self.excess[at] - 1, np.empty(len(at), np.int64)
        rest = self._scan(at, goal, found, np.arange(len(at)))
        node, level = at[rest] // self.BLOCK + 1, np.zeros(len(rest), np.int64)
        while True:  # up, to the first blocks whose least excess is low enough
            high = np.flatnonzero(self.least[self.level_start[level] + node] > goal[rest])
            if not len(high):
                break
            up = node[high] % 2
            level[high] += up
            node[high] = (node[high] + 1) >> up
        while level.any():  # and down, to the first single block of them
            below = np.flatnonzero(level)
            level[below] -= 1
            node[below] *= 2
            node[below] += self.least[self.level_start[level[below]] + node[below]] > goal[rest[below]]
        self._scan(node * self.BLOCK, goal, found, rest)
        return found


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def shard_tree(digests: np.ndarray, costs: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> dict[str, list]:
    """The nodes of conversations that are in order of their turns, then ids.

    ``digests`` and ``costs`` hold all turns in a row, ``sizes`` each
    conversation's number of them. On the spines, n_children, n_leaves and
    saved leave out what comes from other spine nodes, whose shares are not
    known yet.
    """
    starts = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(of)) - starts[of]
    size_before, start_before = np.append(0, sizes[:-1]), np.append(0, starts[:-1])
    comparable = step < size_before[of]
    other = np.ones(len(of), bool)
    other[comparable] = digests[comparable] != digests[(start_before[of] + step)[comparable]]
    parted = _running(other)
    new = parted[1:] > parted[starts[of]]  # from the first turn that differs from the conversation before
    opened = np.diff(_running(new)[np.append(starts, len(new))])
    closed = size_before - (sizes - opened)
    runs = np.concatenate([[1], np.stack([closed, opened], 1).ravel(), [sizes[-1] + 1]])
    opens = np.repeat(np.append(np.arange(len(runs) - 1) % 2 == 0, False), runs)

    at = np.flatnonzero(opens)
    n = len(at)
    close = Parentheses(opens).find_close(at)
    node, end = np.arange(n), np.arange(n) + (close - at + 1) // 2  # a subtree is a run of nodes
    depth, cost = np.append(0, step[new] + 1), np.append(0, costs[new])
    last = np.cumsum(opened)  # the node where each conversation ends
    n_convs = _running(np.bincount(last, minlength=n))
    n_convs = n_convs[end] - n_convs[node]

    by_depth = np.argsort(depth, kind="stable")
    place = depth[by_depth] * n + by_depth
    parent = by_depth[np.searchsorted(place, (depth - 1) * n + node) - 1]
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, last, ids)
    borders = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
    for a, b in zip(borders[-2::-1], borders[:0:-1]):
        np.minimum.at(smallest, parent[by_depth[a:b]], smallest[by_depth[a:b]])

    spine = np.zeros(n, bool)
    spine[:sizes[0] + 1] = True
    keys: dict[int, bytes] = {}
    for first, path in ((0, np.arange(sizes[0] + 1)), (len(sizes) - 1, None)):
        if path is None:
            up = [last[-1]]
            while up[-1]:
                up.append(parent[up[-1]])
            path = np.array(up[::-1])
        key = blake2b(digest_size=_DIGEST)
        keys[0] = key.digest()
        for turn, v in zip(digests[starts[first]:starts[first] + sizes[first]].tolist(), path[1:].tolist()):
            key.update(turn)
            keys[v] = key.digest()
        spine[path] = True

    inner = ~spine
    totals = {"n_children": np.bincount(parent[1:][inner[1:]], minlength=n)}
    for name, own in (("n_leaves", (close == at + 1) & inner), ("saved", np.where(inner, (n_convs - 1) * cost, 0))):
        total = _running(own)
        total = total[end] - total[node]
        below = np.flatnonzero(spine[1:]) + 1
        totals[name] = total.copy()
        np.subtract.at(totals[name], parent[below], total[below])

    members: list = [None] * n
    hashes = [_NO_MEMBERS] * n
    borders = [0, *(np.flatnonzero(np.diff(last)) + 1).tolist(), len(last)]
    for a, b in zip(borders, borders[1:]):
        v, text = int(last[a]), ",".join(map(str, ids[a:b].tolist()))
        if spine[v]:
            members[v] = text
        else:
            hashes[v] = sha256(text.encode()).hexdigest()
    at_spine = spine[parent]
    above = parent.tolist()
    return {
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=at_spine), "n_convs": n_convs,
        **totals, "ends_sha256": hashes, "key": [keys.get(v) for v in range(n)],
        "parent_key": [keys[above[v]] if v and s else None for v, s in enumerate(at_spine.tolist())],
        "cost": cost, "members": members, "first_member": pa.array(ids[np.searchsorted(last, node).clip(max=len(ids) - 1)]),
    }


_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
         "ends_sha256 string, key binary, parent_key binary, cost long, members string, first_member long")


def _arrow(schema: str, columns: dict) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name]).cast(kinds[kind]) for name, kind in fields], [n for n, _ in fields])


def _trees(batches):
    """One shard's nodes from its conversations in order."""
    kept = [b for b in batches if b.num_rows]
    if not kept:
        return
    rows = pa.Table.from_batches(kept).combine_chunks()
    path, costs = (rows.column(c).combine_chunks() for c in ("path", "costs"))
    sizes = np.array([len(p) // _DIGEST for p in path.to_pylist()], np.int64)
    digests = np.frombuffer(b"".join(path.to_pylist()), f"V{_DIGEST}")
    nodes = _arrow(_NODE, shard_tree(digests, costs.flatten().to_numpy(), sizes, rows.column("conv_id").to_numpy()))
    for at in range(0, nodes.num_rows, 10_000):
        yield nodes.slice(at, 10_000)


def _member_hashes(batches):
    """Hash each node's members, which come in runs and in order."""
    at, digest = None, None
    for batch in batches:
        done = []
        for key, members in zip(batch.column("key").to_pylist(), batch.column("members").to_pylist()):
            if key == at:
                digest.update(b",")
            else:
                done += [(at, digest.hexdigest())] if digest else []
                at, digest = key, sha256()
            digest.update(members.encode())
        if done:
            yield _arrow("key binary, ends_sha256 string", dict(zip(("key", "ends_sha256"), zip(*done))))
    if digest:
        yield _arrow("key binary, ends_sha256 string", {"key": [at], "ends_sha256": [digest.hexdigest()]})


def _spine_totals(batches):
    """Add up the spines' nodes, the deepest first, so that children come before their parents."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves if row["n_children"] else 1
            row["saved"] += saved + (row["n_convs"] - 1) * row["cost"]
            above = below.setdefault(row["parent_key"], [0, 0, 0])
            for i, share in enumerate((1, row["n_leaves"], row["saved"])):
                above[i] += share
        if rows:
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _merged_spines(spines: DataFrame) -> DataFrame:
    """Whole nodes from the shares that shards have in them: two paths a shard, however many conversations."""
    shares = spines.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.max("cost").alias("cost"))
    kinds = ", ".join(f"{n} {t}" for n, t in shares.dtypes)
    whole = shares.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_spine_totals, kinds)
    hashes = (spines.where(F.col("members").isNotNull()).select("key", "first_member", "members").repartition("key")
              .sortWithinPartitions("key", "first_member").mapInArrow(_member_hashes, "key binary, ends_sha256 string"))
    return (whole.join(hashes, "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_MEMBERS))))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> DataFrame:
    """One row for each distinct opening: the first turns, any number of them, of one or more conversations.

    ``turns`` has conv_id, turn, role and text. Turns are equal if role and text
    are; null counts as empty. They go by ``turn`` (null first), then by role
    and text. Turns without conv_id belong to no conversation and are left out.
    ``conversations`` names conversations (conv_id) that may have no turns.
    ``cost`` is what a turn costs, by default its text's code points.

    Returns conv_id (the smallest member) and depth, which together name an
    opening; parent_conv_id (the opening one turn shorter; null for the empty
    one); n_convs (members); n_children; n_leaves (openings below, itself
    included, that nothing continues); saved (the cost of the turns below,
    itself included, that members beyond the first need not repeat); and
    ends_sha256 (a digest of the members that end there: their ids in order,
    joined by commas). No conversations: no rows.

    A task holds some bytes of each turn of its conversations, never their texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
                    (F.char_length(text) if cost is None else cost).cast("long").alias("cost"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    in_order = F.sort_array(F.collect_list("turn"))
    paths = checkpointed(rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
                         .agg(in_order.alias("turns"))
                         .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.cost").alias("costs")))
    shards = -(-(paths.agg(F.sum(F.size("costs") + 1)).first()[0] or 1) // SHARD_TURNS)
    nodes = checkpointed(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .mapInArrow(_trees, _NODE))
    spines = checkpointed(_merged_spines(nodes.where(F.col("key").isNotNull())))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    whole = nodes.where(F.col("key").isNull()).unionByName(spines, allowMissingColumns=True)
    above = bounded_broadcast(spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    return (whole.join(above, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*result))
