"""Token counts of documents by greedy word pieces, without building the pieces.

A vocabulary becomes a trie.  Each state of it also knows, for the case that the next character does not
continue any piece, how many pieces the text since the last cut comes to, and which state stands for what is left.
A word is then read once, character by character, however its pieces overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table

#: Stands before each word, in texts as in the vocabulary.
WORD_START = "▁"


class PieceCounter(dict):
    """Counts the pieces of words; counts of words met before are remembered.

    From the left, always the longest piece that matches is taken.  A character that no piece
    covers counts as one piece for each of its bytes in UTF-8.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        vocabulary = set(vocabulary)
        costs = {c: 1 if c in vocabulary else len(c.encode("utf-8")) for piece in vocabulary for c in piece}
        costs.update(dict.fromkeys(vocabulary, 1))
        self.steps: list[dict[str, int]] = [{}]  # state 0 is the start, where nothing is left over
        own = [0]
        for piece, cost in costs.items():
            state = 0
            for c in piece:
                if c not in self.steps[state]:
                    self.steps[state][c] = len(self.steps)
                    self.steps.append({})
                    own.append(0)
                state = self.steps[state][c]
            own[state] = cost
        self.fallback, self.popped = [0] * len(self.steps), [0] * len(self.steps)
        level = [0]
        while level:  # shorter texts first: each state follows from its parent's fallback
            following = []
            for parent in level:
                for c, state in self.steps[parent].items():
                    following.append(state)
                    if own[state]:
                        self.popped[state] = own[state]
                        continue
                    rest, count = self.fallback[parent], self.popped[parent]
                    while c not in self.steps[rest]:
                        rest, count = self.fallback[rest], count + self.popped[rest]
                    self.fallback[state], self.popped[state] = self.steps[rest][c], count
            level = following

    def __missing__(self, word: str) -> int:
        steps, fallback, popped = self.steps, self.fallback, self.popped
        state = count = 0
        for c in WORD_START + word:
            while c not in steps[state]:
                if not state:
                    count += len(c.encode("utf-8"))
                    break
                count, state = count + popped[state], fallback[state]
            else:
                state = steps[state][c]
        while state:
            count, state = count + popped[state], fallback[state]
        self[word] = count
        return count


@lru_cache(maxsize=1)
def piece_counter(vocabulary: tuple[str, ...]) -> PieceCounter:
    """The counter of a vocabulary, built once in each Python worker."""
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str], remembered: int = 500_000) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row of ``docs`` (doc_id, text).

    Words are split at white space; null and empty texts have none.  ``vocabulary`` holds
    the pieces, those that begin a word with :data:`WORD_START`.
    """
    pieces = tuple(sorted(set(vocabulary) - {""}))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter, out = piece_counter(pieces), []
        for text in texts:
            words = (text or "").split()
            out.append((len(words), sum(map(counter.__getitem__, words))))
            if len(counter) > remembered:
                counter.clear()
        return pd.DataFrame(out, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")


def sentencepiece_vocabulary(model_file: str) -> list[str]:
    """The text pieces of a SentencePiece model, without its control and byte tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, with piece_bpe_32k.model of the folder TOKENIZER_DIR."""
    vocabulary = sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
