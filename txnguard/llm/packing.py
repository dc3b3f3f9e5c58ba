"""Packing documents into training sequences of a fixed number of tokens.

Documents are turned into tokens, and only those longer than a sequence are cut.  Pieces above a third
of a sequence fit at most twice into one, so they are matched in pairs first, each with the largest partner that still
fits.  Smaller pieces then go, largest first, to the sequence where they leave the smallest gap.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import read_table, stage

PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


#: Signs, and a run of them at the end of a word.
SIGNS = r"""!"#$%&'()*+,-./:;<=>?@[\]^`{|}~"""
LAST_SIGNS = re.compile(rf"(?<=[^\W_])([{re.escape(SIGNS)}]++)(?!\S)")


class WordTokens(dict):
    """The ids of a word's tokens, as little-endian 32-bit integers.

    The tokenizer drops white space and never looks across it, so each word between ASCII
    white space is encoded once and remembered.
    """

    def __init__(self, tokenizer: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.remembered = Tokenizer.from_str(tokenizer), remembered
        same = lambda *texts: len({tuple(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts}) == 1
        self.parts_signs = all(same(f"word{signs}", f"word {signs}") for signs in [*SIGNS, SIGNS])
        self.ignores_case = same("WORD", "word")
        # Where these stand, case or neighbours can matter: special tokens, and accents that are letters of their own.
        special = [token.content.lower().encode("utf-8") for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.exceptions = [b"\xcc", b"\xcd", *special]
        # Whether the model alone gives the ids of a word of letters, as it does if nothing is put before or into such a word.
        self.model = self.tokenizer.model
        self.plain_letters = not any(token.isalpha() for token in special) and all(
            self.ids_of_letters(word) == self.ids_of([word])[0] for word in (b"word", b"unbelievably", b"xqzj" * 60))

    def split(self, text: str) -> list[bytes]:
        """The words of a text, alike where the tokenizer makes no difference: in lower case, and without the signs at
        their end, which become a word.  So there are fewer to encode."""
        raw = (LAST_SIGNS.sub(r" \1", text) if self.parts_signs else text).encode("utf-8")
        alike = raw.lower() if self.ignores_case else raw
        return (text.encode("utf-8") if any(e in alike for e in self.exceptions) else alike).split()

    def ids_of_letters(self, word: bytes) -> bytes:
        ids = [token.id for token in self.model.tokenize(word.decode("ascii"))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids_of(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]

    def encode(self, text: str, end_id: int) -> bytes:
        """The ids of a text, then ``end_id``."""
        words = self.split(text)
        if len(self) > self.remembered:
            self.clear()
        new = [w for w in set(words) if w not in self]
        if self.plain_letters:  # several times faster than the whole tokenizer
            self.update((w, self.ids_of_letters(w)) for w in new if w.isalpha() and w.islower())
            new = [w for w in new if w not in self]
        for start in range(0, len(new), 2_000):  # an encoding takes far more memory than its ids
            some = new[start:start + 2_000]
            self.update(zip(some, self.ids_of(some)))
        return b"".join([*map(self.__getitem__, words), np.uint32(end_id).astype("<u4").tobytes()])


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The words that a Python worker has met so far, kept from task to task."""
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document in ``docs`` (doc_id, text): its tokens and ``end_id``, cut where
    they exceed ``capacity``.  A null text counts as empty, and has the end token only.

    Returns row (a number for each row of ``docs``), doc_id, piece, start, length and ids_crc32, and ids if
    asked for.  The tokenizer file is read here and sent along, so the executors need not have it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, row = word_tokens(tokenizer), TaskContext.get().partitionId() << 33
        columns = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
        for batch in batches:
            out, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = tokens.encode(text or "", end_id)
                held += len(ids)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    values = (row, doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part))
                    out.append(values + ((np.frombuffer(part, "<i4"),) if with_ids else ()))
                row += 1
                if held > 4 << 20:
                    yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids array<int>" * with_ids)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length (1 to ``capacity``)."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable").tolist()
    waiting: dict[int, list[int]] = {}  # large pieces by length
    small = []
    for i in order:
        (waiting.setdefault(int(lengths[i]), []) if 3 * lengths[i] > capacity else small).append(i)
    lengths_waiting = sum(1 << length for length in waiting)  # bit n: a piece of n tokens waits
    gaps: dict[int, list[int]] = {}  # sequences by the room left in them
    gaps_open = count = 0

    def take(length: int) -> int:
        nonlocal lengths_waiting
        i = waiting[length].pop()
        if not waiting[length]:
            lengths_waiting ^= 1 << length
        return i

    def leave(number: int, room: int) -> None:
        nonlocal gaps_open
        if room:
            gaps.setdefault(room, []).append(number)
            gaps_open |= 1 << room

    while lengths_waiting:
        length = lengths_waiting.bit_length() - 1
        sequence[take(length)] = count
        room = capacity - length
        if partner := lengths_waiting & ((2 << room) - 1):
            fits = partner.bit_length() - 1
            i = take(fits)
            sequence[i], offset[i] = count, length
            room -= fits
        leave(count, room)
        count += 1
    for i in small:
        length = int(lengths[i])
        if enough := gaps_open >> length:
            room = length + (enough & -enough).bit_length() - 1
            number = gaps[room].pop()
            if not gaps[room]:
                gaps_open ^= 1 << room
        else:
            number, room, count = count, capacity, count + 1
        sequence[i], offset[i] = number, capacity - room
        leave(number, room - length)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_size: int = 50_000) -> DataFrame:
    """``pieces``, a stored result of :func:`token_pieces`, with a sequence_id and an offset.

    Pieces are dealt at random, but repeatably, into groups of about ``group_size``, and each group is
    packed by itself; at that size a group wastes about one sequence in ten thousand.
    """
    groups = -(-pieces.count() // group_size) or 1

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["row", "piece"], ignore_index=True)
        sequence, offset = pack(frame["length"].to_numpy(), capacity)
        frame["sequence_id"], frame["offset"] = (int(frame["part"].iloc[0]) << 32) + sequence, offset
        return frame.drop(columns="part")

    part = F.pmod(F.xxhash64("row", "piece"), F.lit(groups))
    return (pieces.withColumn("part", part).groupBy("part")
            .applyInPandas(place, PIECES + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``docs`` has (doc_id, text); each row is packed, repeated ones too.  With ``with_ids`` every piece
    carries its token ids: a sequence's pieces in the order of their offsets are its tokens.
    """
    pieces = stage(token_pieces(docs, tokenizer_file, capacity, with_ids=with_ids), "pieces")
    packed = pack_pieces(pieces.drop("ids"), capacity)
    if with_ids:
        packed = packed.join(pieces.select("row", "piece", "ids"), ["row", "piece"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table with the tokenizer word_bpe_49k.json of the folder TOKENIZER_DIR."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)
