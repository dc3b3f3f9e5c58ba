"""Language-model scores of documents by a weighted backoff automaton.

Counts of words and word pairs over all training documents are smoothed into a model in which every word is
a state.  An arc leads from a state to each word that was seen after it, and a failure arc, with its own weight, to the
start state, which knows every word.  A text is read once from left to right; the state is carried along, and the log
probabilities of the arcs add up.

The counts of a large corpus fit on no machine.  Documents are therefore gathered into blocks.  Each block asks for
the counts of the words and pairs it holds, the counts are summed in shards over all blocks, and a block
then builds the part of the automaton that its own documents can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import fold, read_table, stage

#: Stands for the end of a text, and before its first word.  No word contains white space.
END = b"\n"
BLOCK = ("block long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, words binary, tokens binary, "
         "keys long, train_tokens long")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _pack(values: np.ndarray) -> bytes:
    """Compresses integers byte plane by byte plane, which suits sorted and small ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def text_blocks(docs: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """Gathers ``docs`` (doc_id, text, held_out) into blocks of about ``block_bytes`` of text.

    Words are lower-cased (A-Z) and split at ASCII white space; each text ends with one end token.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 33
        numbers, ids, held, sizes, parts, size = _Numbers({END: 0}), [], [], [], [], 0

        def row() -> pd.DataFrame:
            tokens, counts = np.concatenate(parts), np.array(sizes)
            words = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), "<u8", len(numbers))
            pairs = len(np.unique(_before(tokens) * len(words) + tokens))
            return pd.DataFrame({"block": [block], "doc_ids": [ids], "held_out": [held], "sizes": [sizes],
                                 "words": [words.tobytes()], "tokens": [_pack(tokens.astype("<i4"))],
                                 "keys": [len(words) + pairs], "train_tokens": [int(counts[~np.array(held)].sum())]})

        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["held_out"]):
                raw = (text or "").encode("utf-8").lower()
                tokens = np.array([*map(numbers.__getitem__, raw.split()), 0], np.int64)
                ids.append(None if doc_id is pd.NA else doc_id)
                held.append(bool(out))
                sizes.append(len(tokens))
                parts.append(tokens)
                size += len(raw) + 1
                if size >= block_bytes:
                    yield row()
                    block += 1
                    numbers, ids, held, sizes, parts, size = _Numbers({END: 0}), [], [], [], [], 0
        if ids:
            yield row()

    return docs.select("doc_id", "text", "held_out").mapInPandas(gather, BLOCK)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; before the first of a text stands the end token of the text before."""
    return np.concatenate([[0], tokens[:-1]])


class _Counts:
    """What one block asks for: its words and pairs as 64-bit keys, in rising order, with its own training counts."""

    def __init__(self, held_out, sizes, words: bytes, tokens: bytes):
        self.words, self.tokens = np.frombuffer(words, "<u8"), _unpack(tokens, "<i4").astype(np.int64)
        self.pairs, place = np.unique(_before(self.tokens) * len(self.words) + self.tokens, return_inverse=True)
        first, second = np.divmod(self.pairs, len(self.words))
        mixed = (self.words[first] * np.uint64(0x9E3779B97F4A7C15)) ^ self.words[second]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        training = np.repeat(~np.array(held_out, bool), sizes)
        self.keys, self.counts, self.order = [], [], []
        for keys, where in ((self.words, self.tokens), (mixed ^ (mixed >> np.uint64(32)), place)):
            order = np.argsort(keys)
            self.order.append(order)
            self.keys.append(keys[order])
            self.counts.append(np.bincount(where, training, len(keys))[order].astype("<u4"))

    def totals(self, kind: int, answers: list[bytes]) -> np.ndarray:
        """The answers of all shards in turn, back in the order of the block's words or pairs."""
        out = np.zeros(len(self.keys[kind]))
        out[self.order[kind]] = np.concatenate([_unpack(a, "<u8") for a in answers])
        return out


def corpus_counts(blocks: DataFrame, keys_per_shard: int = 4_000_000) -> DataFrame:
    """For each block and shard, how often its words (kind 0) and pairs (kind 1) come in all training texts.

    ``known`` is the number of different words seen in training, on one row of each shard.  A block
    names a word or pair once, however common it is, so no shard gets more than its share.
    """
    shards = max(1, -(-(blocks.agg(F.sum("keys")).first()[0] or 0) // keys_per_shard))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, out = _Counts(row.held_out, row.sizes, row.words, row.tokens), []
                for kind, (keys, counts) in enumerate(zip(own.keys, own.counts)):
                    shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
                    starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
                    for start, end in zip(starts, [*starts[1:], len(keys)]):
                        out.append((kind, int(shard[start]), row.block, _pack(keys[start:end]), _pack(counts[start:end])))
                yield pd.DataFrame(out, columns=["kind", "shard", "block", "keys", "counts"])

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack(k, "<u8") for k in frame["keys"]]
        counts = np.concatenate([_unpack(c, "<u4") for c in frame["counts"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = frame[["block", "kind", "shard"]].copy()
        out["totals"] = [_pack(t) for t in np.split(totals[place].astype("<u8"), ends)]
        out["known"] = [int((totals > 0).sum()) if frame["kind"].iloc[0] == 0 else 0] + [0] * (len(frame) - 1)
        return out

    asked = blocks.select("block", "held_out", "sizes", "words", "tokens").mapInPandas(
        ask, "kind int, shard long, block long, keys binary, counts binary")
    return asked.groupBy("kind", "shard").applyInPandas(
        answer, "block long, kind int, shard long, totals binary, known long")


def score_texts(docs: DataFrame, strength: float = 0.5, power: float = 0.15) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, held_out); texts that are not held out are learned from.

    A state that was seen n times keeps the share (strength / (n + strength)) ** power for its failure arc, so the
    probabilities of what can follow it sum to one.  A null text counts as empty.  Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by single words
    alone) and score (by the automaton).
    """
    blocks = stage(text_blocks(docs), "text-blocks")
    answers = stage(corpus_counts(blocks), "corpus-counts")
    total = blocks.agg(F.sum("train_tokens")).first()[0] or 0
    distinct = answers.agg(F.sum("known")).first()[0] or 0

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, found = block.iloc[0], found.sort_values("shard")
        own = _Counts(row["held_out"], row["sizes"], row["words"], row["tokens"])
        seen, together = (own.totals(kind, found.loc[found["kind"] == kind, "totals"].tolist()) for kind in (0, 1))
        single = (seen + 0.1) / (total + 0.1 * (distinct + 1))
        kept = (strength / (seen + strength)) ** power
        first, second = np.divmod(own.pairs, len(seen))
        known = together > 0
        first, second, together = first[known], second[known], together[known]
        weights = np.log10((1 - kept[first]) * together / seen[first] + kept[first] * single[second])
        arcs = dict(zip(own.pairs[known].tolist(), weights.tolist()))
        start, failure, states = np.log10(single).tolist(), np.log10(kept).tolist(), len(seen)
        scores, state, score, tokens = [], 0, 0.0, own.tokens.tolist()
        for token in tokens:
            arc = arcs.get(state * states + token)
            score += failure[state] + start[token] if arc is None else arc
            state = token
            if not token:  # the text's end
                scores.append(score)
                score = 0.0
        starts = np.cumsum(row["sizes"]) - row["sizes"]
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row["doc_ids"]], "Int64"),
            "held_out": row["held_out"], "n_tokens": row["sizes"],
            "n_known": np.add.reduceat((seen > 0)[own.tokens].astype(np.int64), starts), "train_tokens": total,
            "base_score": np.add.reduceat(np.log10(single)[own.tokens], starts), "score": scores})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, SCORES)


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a tenth of it, by id, is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out")))
