"""The corpus pipeline as a chain, and what its stages and folds promise."""

import random
import zlib

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from txnguard.llm import simhash, token_counts
from txnguard.llm.staging import fold


def test_stages_in_turn(spark, documents, tmp_path):
    rng = random.Random(9)
    words = [" ".join(rng.choices("river stone cloud green paper light seven among".split(), k=60)) for _ in range(12)]
    texts = [*words, words[0], words[0], words[1] + " ", None, "", "long " * 9_000]
    docs = documents(texts, ["a", "b"] * 9)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", "copies"], name
    kept = {r.doc_id for r in docs.collect()}
    assert len(kept & {0, 12, 13}) <= 1 and len(kept & {1, 14}) <= 1 and len(kept & {15, 16}) <= 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == kept and all(len(r.ids) == r.length <= 4096 for r in pieces)


def test_fingerprints_bit_by_bit(spark, documents):
    rng = random.Random(10)
    texts = [None, "", "One", "one TWO", "é B c\x0bd", "x y " * 30_000] + [" ".join(rng.choices("a b C dd", k=30)) for _ in range(20)]
    for r in simhash.fingerprints(documents(texts)).collect():
        words = "".join(c.lower() if c.isascii() else c for c in texts[r.doc_id] or "").encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint % 2**64 == want


def test_token_counts_of_odd_texts(documents):
    docs = documents([None, "", "ab ab\tb", "ab ab\tb", "ñ"], ids=[1, 2, 3, 3, 4])
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, ["▁a", "b", "▁", "a", ""]).collect())
    assert got == [(1, 0, 0), (2, 0, 0), (3, 3, 6), (3, 3, 6), (4, 1, 3)]
    assert token_counts.count_tokens(docs.limit(0), ["a"]).count() == 0


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(-50, 500).select("id", fold("id", 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in rows)
    assert spark.range(1).select(F.lit(None).cast("long").alias("id")).select(fold("id", 5)).first()[0] == 0
