"""Exact and near duplicates against comparisons of all pairs."""

import random

from txnguard.llm import exact_dedup, simhash
from txnguard.llm.components import connected_components


def test_exact_duplicates_of_odd_texts(documents):
    long = "ab c" * 20_000  # several blocks
    texts = [None, "", "x", "x ", "x", long, long + "!", long, "X"]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, None]
    rows = exact_dedup.exact_duplicates(documents(texts, ids=ids)).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (5, 2, False), 4: (4, 1, True), 5: (5, 2, True),
                   6: (8, 2, False), 7: (7, 1, True), 8: (8, 2, True), None: (None, 1, True)}


def test_repeated_rows_leave_one(documents):
    docs = documents(["same", "same", "same", "other"], ids=[1, 1, 0, 2])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "same"), (2, "other")]


def test_empty_tables(documents):
    docs = documents(["x"]).limit(0)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def test_near_links_match_all_pairs(spark):
    rng = random.Random(3)
    values = {0, -1}
    for _ in range(60):  # chains of fingerprints a few bits apart
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value - 2**64 if value >= 2**63 else value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    points = spark.createDataFrame([(v,) for v in sorted(values)], "fingerprint long")
    for most in (1, 2, 3):
        root = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a in values:
                for b in values:
                    if ((a ^ b) & (2**64 - 1)).bit_count() <= most and root[a] > root[b]:
                        root[a], changed = root[b], True
        want = {(v, r) for v, r in root.items() if v != r}
        for crowd in (0, 64):  # without and with comparing pairs
            links = simhash.near_links(points, most, crowd)
            assert {tuple(r) for r in connected_components(links).collect()} == want


def test_thresholds_cover_every_distance():
    cost, chosen = simhash.allocate_thresholds([[0, 5, 50, 500], [0, 1, 2, 300], [0, 9, 90, 900]], 2)
    assert sum(chosen) == 0 and (cost, chosen) == (7, [0, 1, -1])


def test_near_duplicates_keep_one_of_each_group(documents):
    docs = documents([None, "", "One two three", "one  TWO three", "something else here"], ids=[4, 3, 2, 1, 0])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == {4: 3, 3: 3, 2: 1, 1: 1, 0: 0}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [0, 1, 3]
