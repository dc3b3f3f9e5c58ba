"""A prefix trie over conversations: which beginnings they share, and what sharing them saves.

A node stands for a sequence of first turns, and its members are the conversations that begin with it.  The conversations are
sorted by their turns and cut into shards at splitters, so a node's members are neighbours.  Only nodes on a splitter's own
path can have members in several shards; these form the skeleton.  Its trie is sent to all tasks.  Each shard is read once in
order and finishes every other node, and the skeleton's nodes are summed up over the shards afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table, stage

#: The first node of every trie, without turns.
ROOT = 0
#: What a shard finds: nodes of its own (kind 0), its part of skeleton nodes (kind 1) and of the ids that end there (kind 2).
FOUND = ("kind int, conv_id long, depth int, parent_conv_id long, skeleton int, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, ends string")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the turns of each conversation in order, from ``turns`` (conv_id, turn, role, text).

    A turn becomes a digest of its role and text, and the text's length.  Null roles and texts count as empty, null turns come
    first, and turns with the same number are ordered by their digests.  Rows without a conv_id are left out.
    A conversation's digests have to fit into one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    in_order = F.sort_array(F.collect_list(F.struct("turn", digest.alias("digest"), F.char_length(text).alias("length"))))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(in_order, lambda t: F.struct(t["digest"].alias("digest"), t["length"].alias("length"))).alias("path"))


def with_shared_openings(paths: DataFrame, block: int = 100, longest: int = 5) -> DataFrame:
    """``paths`` (conv_id, path) in which the first turns come from the first conversation of each block of ids.

    A conversation takes as many of them as the checksum of its id says, ``longest`` at most, in place of as many of its own.
    """
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).cast("int")
    openings = paths.where(F.col("conv_id") % block == 0).select(
        F.col("conv_id").alias("opening_id"), F.slice("path", 1, longest).alias("opening"))
    first = F.col("conv_id") - F.col("conv_id") % block
    own = F.slice("path", taken + 1, F.greatest(F.size("path"), F.lit(1)))
    joined = paths.join(openings, first == openings["opening_id"], "left")
    return joined.select("conv_id", F.when(F.col("opening").isNull(), own)
                         .otherwise(F.concat(F.slice("opening", F.lit(1), taken), own)).alias("path"))


@dataclass
class Node:
    """A node whose members are being read."""

    depth: int
    length: int = 0
    skeleton: int = -1
    first: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    waiting: list[tuple] = field(default_factory=list)  # children that need this node's smallest member


class Skeleton:
    """The trie of the splitters' paths.  Nodes are numbered, each after its parent."""

    def __init__(self, splitters: list[tuple[list[tuple[bytes, int]], int]]):
        self.steps: dict[tuple[int, bytes], int] = {}
        self.parents, self.lengths = [-1], [0]
        for path, _ in splitters:
            at = ROOT
            for digest, length in path:
                if (at, digest) not in self.steps:
                    self.steps[at, digest] = len(self.parents)
                    self.parents.append(at)
                    self.lengths.append(length)
                at = self.steps[at, digest]


def read_shards(frames: Iterator[pd.DataFrame], skeleton: Skeleton, chunk: int = 50_000) -> Iterator[list[tuple]]:
    """Reads (shard, conv_id, path) in order and gives rows of :data:`FOUND`, about ``chunk`` at a time."""
    out: list[tuple] = []
    shard, before, open_nodes = -1, [], []

    def give_ends(node: Node) -> None:
        out.append((2, int(node.ends[0]), None, None, node.skeleton, None, None, None, None, None, ",".join(node.ends)))
        node.ends = []

    def close() -> None:
        node = open_nodes.pop()
        parent = open_nodes[-1] if open_nodes else None
        out.extend((*row[:3], node.first, *row[4:]) for row in node.waiting)
        if parent:
            parent.n += node.n
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
        if node.skeleton >= 0:
            out.append((1, node.first, node.depth, None, node.skeleton, node.n, node.children, node.leaves, node.saved,
                        None, None))
            if node.ends:
                give_ends(node)
            return
        node.saved += (node.n - 1) * node.length
        node.leaves = node.leaves or 1
        parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved
        row = (0, node.first, node.depth, None, parent.skeleton, node.n, node.children, node.leaves, node.saved,
               hashlib.sha256(",".join(node.ends).encode()).hexdigest(), None)
        (out if parent.skeleton >= 0 else parent.waiting).append(row)

    for frame in frames:
        for number, conv_id, turns in zip(frame["shard"].tolist(), frame["conv_id"].tolist(), frame["path"]):
            path = [(t["digest"], t["length"]) for t in turns]
            if number != shard:
                while open_nodes:
                    close()
                shard, before, open_nodes = number, [], [Node(0, skeleton=ROOT)]
            common = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
            while len(open_nodes) > common + 1:
                close()
            for digest, length in path[common:]:
                known = skeleton.steps.get((open_nodes[-1].skeleton, digest), -1)
                open_nodes.append(Node(len(open_nodes), length, known))
            last, before = open_nodes[-1], path
            last.n, last.first = last.n + 1, conv_id if last.first is None else min(last.first, conv_id)
            last.ends.append(str(conv_id))
            if last.skeleton >= 0 and len(last.ends) >= chunk:
                give_ends(last)
            if len(out) >= chunk:
                yield out
                out = []
    while open_nodes:
        close()
    yield out


def _hash_ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes the ids of one skeleton node after the other, each read piece by piece."""
    node, digest = None, None
    for frame in frames:
        for number, ends in zip(frame["skeleton"].tolist(), frame["ends"]):
            if number == node:
                digest.update(b"," + ends.encode())
            else:
                if digest:
                    yield pd.DataFrame({"skeleton": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = number, hashlib.sha256(ends.encode())
    if digest:
        yield pd.DataFrame({"skeleton": [node], "ends_sha256": [digest.hexdigest()]})


def _skeleton_rows(skeleton: Skeleton, found: DataFrame) -> list[tuple]:
    """Sums the shards' parts of each skeleton node, then adds up every subtree from its leaves."""
    sums = found.where("kind = 1").groupBy("skeleton").agg(
        F.min("conv_id"), F.min("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"))
    nodes = {row[0]: list(row[1:]) for row in sums.collect()}  # no more than the splitters have turns
    for number in sorted(nodes, reverse=True):  # children before parents
        node, parent = nodes[number], nodes.get(skeleton.parents[number])
        node[4] = node[4] or 1
        node[5] += (node[2] - 1) * skeleton.lengths[number]
        if parent:
            parent[3], parent[4], parent[5] = parent[3] + 1, parent[4] + node[4], parent[5] + node[5]
    return [(number, *node, nodes[skeleton.parents[number]][0] if number else None) for number, node in nodes.items()]


def prefix_trie(paths: DataFrame, turns_per_shard: int = 200_000, shards: int | None = None) -> DataFrame:
    """Every node of the trie over ``paths`` (conv_id, path), a stored table with one row for each conversation.

    Returns for each node: conv_id (its smallest member), depth, parent_conv_id (the parent's smallest member; null at the
    root), n_convs (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens (summed over its subtree:
    characters of a node's last turn, for each member but one) and ends_sha256 (of the members that end here: their ids in
    rising order, joined by commas).  A conversation without turns ends at the root; without conversations there are no nodes.

    Conversations are dealt into ``shards`` (by default the session's shuffle partitions, or more, of ``turns_per_shard`` turns)
    by splitters drawn from a hash of the ids.  Equal conversations are split by id, so any number of them is spread.
    """
    spark = paths.sparkSession
    conversations, turns = paths.agg(F.count("*"), F.sum(F.size("path"))).first()
    if not conversations:
        return spark.createDataFrame([], NODES)
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // turns_per_shard))
    draws = 20 * shards
    drawn = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(max(1, conversations // draws))) == 0)
    keys = sorted(([(bytes(t.digest), t.length) for t in row.path], row.conv_id) for row in drawn.collect())
    splitters = [keys[len(keys) * i // shards] for i in range(1, shards)] if keys else []
    splitters = sorted({(tuple(path), conv_id) for path, conv_id in splitters})
    skeleton = Skeleton(splitters)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        keys = ((tuple((t["digest"], t["length"]) for t in p), i) for p, i in zip(path, conv_id.tolist()))
        return pd.Series([bisect_right(splitters, key) for key in keys], dtype="int32")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in read_shards(frames, skeleton):
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")], dtype=object)

    dealt = paths.select(shard_of("path", "conv_id").alias("shard"), "conv_id", "path").repartitionById(shards, "shard")
    found = stage(dealt.sortWithinPartitions("shard", "path", "conv_id").mapInPandas(read, FOUND), "trie-nodes")
    ends = (found.where("kind = 2").select("skeleton", "conv_id", "ends")
            .repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
            .mapInPandas(_hash_ends, "skeleton int, ends_sha256 string"))
    shared = spark.createDataFrame(_skeleton_rows(skeleton, found), "skeleton int, conv_id long, depth int, n_convs long, "
                                   "n_children long, n_leaves long, saved_tokens long, parent_conv_id long")
    top = shared.join(ends, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    below = found.where("kind = 0").join(shared.select("skeleton", F.col("conv_id").alias("above")), "skeleton", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [F.col(name).cast(kind) for name, kind in map(str.split, NODES.split(", "))]
    return below.select(columns).unionByName(top.select(columns))


def prefix_trie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of the whole ``conversations`` table, whose openings are shared within each hundred of ids."""
    paths = stage(conversation_paths(read_table(spark, tables_dir, "conversations")), "conversation-paths")
    return prefix_trie(stage(with_shared_openings(paths), "shared-openings"))
