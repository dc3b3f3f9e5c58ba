"""The prefix trie of conversations against one built node by node."""

import hashlib
import random
import zlib
from collections import defaultdict

from txnguard.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def rebuilt(rows):
    """Each conversation's turns, its opening taken from the first one of its hundred."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[:taken[c]] + own[c][taken[c]:] for c in own}


def brute_force(paths):
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].add(c)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if len(paths[c]) == len(node))))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves),
                 saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_matches_brute_force(spark):
    # made-up chat turns
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["yes", "no", "Ünï", "", None]), "x")
            for c in [*range(0, 60), *range(100, 160), 205, *range(300, 340)] for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "the same", "x") for c in range(400, 480) for t in range(4)]  # a large group of copies
    rows += [(500, t, None, "long" * 500, "x") for t in range(120)] + [(7, None, "user", "first", "x"), (None, 0, "user", "a", "x")]
    rows += [row for row in rows if row[0] == 3]  # loaded twice
    table = spark.createDataFrame(rows, SCHEMA)
    paths = conversations.with_shared_openings(conversations.conversation_paths(table))
    want = brute_force(rebuilt(rows))
    for shards in (1, 3, 40):
        got = [tuple(r) for r in conversations.prefix_trie(paths, shards=shards).collect()]
        assert len(got) == len(want) and set(got) == want


def test_ends_of_a_skeleton_node_are_hashed_in_pieces(spark):
    node = conversations.Skeleton([(((b"a", 1),), 5)])
    frame = spark.createDataFrame([(0, i, [(bytearray(b"a"), 1)]) for i in range(10)],
                                  "shard int, conv_id long, path array<struct<digest: binary, length: int>>").toPandas()
    frame["path"] = [[{"digest": b"a", "length": 1}]] * 10
    rows = [row for part in conversations.read_shards(iter([frame]), node, chunk=3) for row in part]
    assert [row[-1] for row in rows if row[0] == 2] == ["0,1,2", "3,4,5", "6,7,8", "9"]


def test_empty_table(spark):
    paths = conversations.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert conversations.prefix_trie(paths).count() == 0
