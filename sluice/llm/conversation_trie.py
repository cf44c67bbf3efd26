"""The prefix trie of conversations, from vertical bitmaps.

Conversations that start with the same turns share the path of these turns. In a shard
of some conversations, an index gives for each turn at each position the set of
conversations that have it there, as the bits of one number. Going down the trie, a
node's set and the postings of the next position give its children's sets; counts are
numbers of bits.

Shards don't see each other, so each says what its own conversations add to a node. To
count shared nodes once, every node belongs to the member with the smallest id. A first
walk finds these owners, a second one adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import shared_dir

#: Conversations in a shard, and turns from which on it takes no more.
SHARD, SHARD_TURNS = 1024, 50_000
_ROOT = bytes(16)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as arrays: digests of role and text, and lengths of the texts. Sorted by id."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("digest"), F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = rows.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars"))
    return rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id")


def _shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        turns = frame["digests"].str.len().to_numpy().cumsum()
        at = 0
        while at < len(frame):
            past = turns[at - 1] if at else 0
            end = min(at + SHARD, max(at + 1, int(turns.searchsorted(past + SHARD_TURNS, side="right"))))
            yield frame.iloc[at:end]
            at = end


class Bitmaps:
    """The index of a shard: bit i stands for its i-th conversation."""

    def __init__(self, digests: list[list[int]]):
        self.digests = digests
        self.postings: list[dict[int, int]] = [{} for _ in range(max(map(len, digests), default=0) + 1)]
        self.ends = [0] * len(self.postings)  # by length
        for i, turns in enumerate(digests):
            bit = 1 << i
            for at, turn in enumerate(turns):
                self.postings[at][turn] = self.postings[at].get(turn, 0) | bit
            self.ends[len(turns)] |= bit

    def nodes(self) -> Iterator[tuple[int, int, int, bytes]]:
        """Depth first, each node's members, depth, the place of its parent in this order, and key: a digest of its turns."""
        stack = [((1 << len(self.digests)) - 1, 0, -1, _ROOT)]
        place = 0
        while stack:
            members, depth, parent, key = stack.pop()
            yield members, depth, parent, key
            rest = members & ~self.ends[depth]
            while rest:
                turn = self.digests[(rest & -rest).bit_length() - 1][depth]
                child = members & self.postings[depth][turn]
                rest &= ~child
                below = hashlib.blake2b(key + turn.to_bytes(8, "little", signed=True), digest_size=16).digest()
                stack.append((child, depth + 1, place, below))
            place += 1


def _first_walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each node in a shard: key, parent's key, depth, smallest member, and whether a member goes on."""
    for shard in _shards(frames):
        ids, index = shard["conv_id"].tolist(), Bitmaps([d.tolist() for d in shard["digests"]])
        out, keys = [], []
        for members, depth, parent, key in index.nodes():
            keys.append(key)
            first = ids[(members & -members).bit_length() - 1]
            out.append((key, keys[parent] if depth else None, depth, first, bool(members & ~index.ends[depth])))
        yield pd.DataFrame(out, columns=["key", "above", "depth", "first", "goes_on"])


def _owners(sequences: DataFrame) -> DataFrame:
    """Of each conversation that owns nodes: the depth of its first one, the owner above that, and whether its last is a leaf.

    A conversation owns its nodes from some depth on, up to its end.
    """
    schema = "key binary, above binary, depth long, first long, goes_on boolean"
    nodes = sequences.mapInPandas(_first_walk, schema).groupBy("key", "above", "depth")
    nodes = nodes.agg(F.min("first").alias("first"), F.max("goes_on").alias("goes_on")).checkpoint()
    owners = nodes.groupBy("first").agg(
        F.min("depth").alias("owned_from"), F.min_by("above", "depth").alias("above"), (~F.max_by("goes_on", "depth")).alias("leaf")
    )
    parents = nodes.select(F.col("key").alias("above"), F.col("first").alias("parent"))
    return owners.join(parents, "above", "left").select(F.col("first").alias("conv_id"), "owned_from", "leaf", "parent")


def _second_walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each node in a shard, what the shard's conversations add to it, and the ids of those that end there."""
    for shard in _shards(frames):
        ids, parents = shard["conv_id"].tolist(), shard["parent"].tolist()
        index = Bitmaps([d.tolist() for d in shard["digests"]])
        chars = [c.tolist() for c in shard["chars"]]
        owned_from = shard["owned_from"].tolist()
        owns, leaves = [0] * (len(index.ends) + 1), 0  # by depth, the conversations that own their node there
        for i, (start, leaf) in enumerate(zip(owned_from, shard["leaf"].tolist(), strict=True)):
            leaves |= leaf << i
            if start >= 0:
                for depth in range(start, len(index.digests[i]) + 1):
                    owns[depth] |= 1 << i
        out, above = [], []
        for members, depth, parent, key in index.nodes():
            first = (members & -members).bit_length() - 1
            owned = members & owns[depth]  # one bit at most
            saved = (members.bit_count() - owned.bit_count()) * chars[first][depth - 1] if depth else 0
            over = -1
            if owned and depth:
                over = parents[first] if owned_from[first] == depth else ids[first]
            ended, rest = [], members & index.ends[depth]
            while rest:
                ended.append(ids[(rest & -rest).bit_length() - 1])
                rest &= rest - 1
            counts = [members.bit_count(), (members & owns[depth + 1]).bit_count(), (members & leaves).bit_count(), saved]
            out.append([key, ids[first], depth, bool(owned and depth), over, *counts, ended])
            above.append(parent)
        for node, parent in zip(reversed(out), reversed(above), strict=True):
            if parent >= 0:
                out[parent][8] += node[8]  # children come after their parents
        yield pd.DataFrame(out, columns=_PARTS)


_PARTS = ["key", "conv_id", "depth", "has_parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def trie_parts(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of each shard: a row for each node that its conversations pass, with the ids that end there.

    Rows with one key are parts of one node: counts add up, conv_id is the smallest, and
    only one part has the parent. Lists of ends follow each other by conv_id.
    """
    shared_dir(turns.sparkSession)
    sequences = _sequences(turns, conversations).checkpoint()
    weighed = sequences.join(_owners(sequences), "conv_id", "left").select(
        "conv_id", "digests", "chars", F.coalesce("owned_from", F.lit(-1)).alias("owned_from"),
        F.coalesce("leaf", F.lit(False)).alias("leaf"), F.coalesce("parent", F.lit(-1)).alias("parent"),
    )
    weighed = weighed.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    schema = (
        "key binary, conv_id long, depth long, has_parent boolean, parent_conv_id long, n_convs long, n_children long,"
        " n_leaves long, saved_tokens long, ends array<long>"
    )
    return weighed.mapInPandas(_second_walk, schema)


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of each node; they follow each other, also across frames."""
    key = node = total = None
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    def frame_of(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"parent_conv_id": "Int64"})

    for frame in frames:
        out = []
        for part in frame.itertuples(index=False):
            if part.key != key:
                if key is not None:
                    out.append((*node, total.hexdigest()))
                key, total, started = part.key, hashlib.sha256(), False
                node = [part.conv_id, part.depth, None, 0, 0, 0, 0]
            if part.has_parent:
                node[2] = part.parent_conv_id
            for i, value in enumerate((part.n_convs, part.n_children, part.n_leaves, part.saved_tokens), 3):
                node[i] += value
            if len(part.ends):
                total.update(("," * started + ",".join(map(str, part.ends.tolist()))).encode())
                started = True
        yield frame_of(out)
    if key is not None:
        yield frame_of([(*node, total.hexdigest())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of conversations, given by turns with conv_id, turn, role and text.

    Each sequence of turns (role and text) that a conversation starts with is a node, down
    from the root, which has none. Returns for each node its smallest member as conv_id, its
    depth, the same of its parent (NULL for the root), n_convs, n_children, n_leaves (in its
    subtree), saved_tokens (characters that sharing saves in its subtree) and ends_sha256: of
    the ids of the conversations that end there, in order, joined by commas.

    conversations (conv_id) may name conversations without turns, too. NULL roles and texts
    are empty, turns without a number come first, those of one number go by role; turns
    without conv_id are left out. Turns are told apart by 64-bit digests.
    """
    parts = trie_parts(turns, conversations).repartition("key").sortWithinPartitions("key", "conv_id")
    schema = (
        "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
        " ends_sha256 string"
    )
    return parts.mapInPandas(_merged, schema)
