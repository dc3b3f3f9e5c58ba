"""Toxicity scores by a support vector machine with a string kernel on sentences.

Two pieces of a sentence are alike when they share subsequences of letters, and gaps count against them. So an insult is
still recognised with letters inserted, left out or spelled apart, and so is abuse made of several ordinary words.
Nyström landmarks turn this kernel into a short vector for each piece, and a linear machine on these vectors tells toxic
pieces from others. A text is as toxic as its worst sentence, which is as toxic as its worst piece.

Labels are given for documents. All sentences of clean documents are clean; of toxic ones, those are taken for toxic that
hold a phrase which toxic documents use much more often than clean ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.staging import fold, read_table, stage

#: Letters are told apart up to this many; number 0 is white space.
ALPHABET = 32
#: The subsequences that start at this many neighbouring letters make a piece.
STARTS = 12
#: A subsequence has four letters and ends at most this many letters after its first.
REACH = 6
#: Letters that a piece covers.
PIECE = STARTS + REACH
#: What each letter of a span costs a shared subsequence.
DECAY = 0.6
#: Longer texts are scored in overlapping blocks of this many letters.
BLOCK = 50_000
#: Sentences end at these signs; one without them is cut at 400 characters.
SENTENCE = r"[^.!?\n]{1,400}"


def _letter_number(point: int) -> int:
    """1 to 26 for Latin letters, accents aside, 27 to 31 for others, 0 for white space, -1 for signs and digits."""
    sign = unicodedata.normalize("NFD", chr(point).lower())[0]
    if "a" <= sign <= "z":
        return ord(sign) - ord("a") + 1
    return 27 + point % 5 if sign.isalpha() else 0 if sign.isspace() else -1


NUMBERS = np.array([_letter_number(point) for point in range(0x3000)], np.int8)


def letters(text: str | None) -> np.ndarray:
    """A text as letter numbers, with one white space around each word and a piece of white space at the end.

    Signs and digits are left out, so a word with some inside stays one word, as does a word spelled apart.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    numbers = np.where(points < len(NUMBERS), NUMBERS.take(points, mode="clip"), 27 + points % 5).astype(np.int8)
    numbers = np.concatenate([[0], numbers[numbers >= 0], [0]]).astype(np.int8)
    numbers = numbers[(numbers != 0) | np.append(True, numbers[:-1] != 0)]
    space, apart = numbers == 0, np.zeros(len(numbers), bool)
    apart[2:-2] = space[2:-2] & space[:-4] & space[4:]
    return np.concatenate([numbers[~apart], np.zeros(PIECE, np.int8)])


def _subsequences(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All four-letter subsequences of each piece, as numbers, and the weights of their places."""
    places = list(combinations(range(1, REACH + 1), 3))
    windows = [pieces[:, k:k + STARTS].astype(np.int32) for k in range(REACH + 1)]
    found = [((windows[0] * ALPHABET + windows[i]) * ALPHABET + windows[j]) * ALPHABET + windows[k] for i, j, k in places]
    return np.hstack(found), np.repeat([DECAY ** (k + 1) for _, _, k in places], STARTS).astype(np.float32)


def piece_kernel(pieces: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """For each piece and landmark: their shared subsequences, each weighted by :data:`DECAY` to the length it
    spans in both. Those that end with two white spaces do not count, so that the end of a text is like no other."""
    found, weights = _subsequences(landmarks)
    known, place = np.unique(found, return_inverse=True)
    spectra = np.zeros((len(known) + 1, len(landmarks)), np.float32)  # the last row is for unknown subsequences
    np.add.at(spectra, (place.reshape(found.shape), np.arange(len(landmarks))[:, None]), weights)
    spectra[:-1][known % ALPHABET**2 == 0] = 0
    row = np.full(ALPHABET**4, len(known), np.int32)
    row[known] = np.arange(len(known))
    return np.vstack([np.einsum("psl,s->pl", spectra[row[_subsequences(part)[0]]], weights)
                      for part in np.array_split(pieces, -(-len(pieces) // 200))])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted machine.  ``table`` has its weight for every subsequence of four letters: the landmarks'
    subsequences, summed with the landmarks' weights, so a piece need not meet each landmark again."""

    table: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def piece_margins(self, numbers: np.ndarray) -> np.ndarray:
        """How far the piece that starts at each letter lies on the toxic side."""
        return np.concatenate([self._block_margins(numbers[start:start + BLOCK + PIECE - 1].astype(np.int32))
                               for start in range(0, len(numbers) - PIECE + 1, BLOCK)])

    def _block_margins(self, numbers: np.ndarray) -> np.ndarray:
        n = len(numbers) - REACH
        first, second, third = (numbers * ALPHABET**k for k in (3, 2, 1))
        total = np.zeros(n, np.float32)
        for span in range(3, REACH + 1):
            part = np.zeros(n, np.float32)
            for i, j in combinations(range(1, span), 2):
                part += self.table.take(first[:n] + second[i:n + i] + third[j:n + j] + numbers[span:n + span])
            total += np.float32(DECAY ** (span + 1)) * part
        sums = np.append(0.0, np.cumsum(total, dtype=np.float64))
        return (sums[STARTS:] - sums[:-STARTS] + self.bias).astype(np.float32)

    def margins(self, texts: Sequence[str | None]) -> np.ndarray:
        """The margin of each text's worst piece."""
        numbers = [letters(text) for text in texts]
        ends = np.cumsum([len(n) for n in numbers])
        starts = np.append(0, ends[:-1])
        pieces = np.append(self.piece_margins(np.concatenate(numbers)), np.float32(-np.inf))
        return np.maximum.reduceat(pieces, np.column_stack([starts, ends - PIECE + 1]).ravel())[::2]

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margin.astype(float) + self.offset).clip(-30, 30)))


def _support_vectors(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray, loss: float = 10.0) -> np.ndarray:
    """A linear machine with squared hinge loss; the last coordinate is the bias.  Newton's method."""
    x, sign = np.hstack([x, np.ones((len(x), 1))]), np.where(toxic, 1.0, -1.0)
    solution = np.zeros(x.shape[1])
    for _ in range(30):
        inside = sign * (x @ solution) < 1
        part = x[inside] * (loss * weight[inside])[:, None]
        new = np.linalg.solve(part.T @ x[inside] + np.diag([*np.ones(x.shape[1] - 1), 1e-6]), part.T @ sign[inside])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution


def _fit_pieces(toxic: np.ndarray, clean: np.ndarray, landmarks: np.ndarray) -> ToxicityModel:
    """The machine on the pieces' Nyström coordinates; both kinds weigh the same."""
    pairs = piece_kernel(landmarks, landmarks)
    size = np.trace(pairs) / len(pairs)
    values, vectors = np.linalg.eigh(pairs / size)
    to_coordinates = vectors / np.sqrt(np.maximum(values, 1e-3)) / size
    is_toxic = np.arange(len(toxic) + len(clean)) < len(toxic)
    solution = _support_vectors(piece_kernel(np.vstack([toxic, clean]), landmarks) @ to_coordinates, is_toxic,
                                np.where(is_toxic, len(clean) / len(toxic), 1.0))
    found, weights = _subsequences(landmarks)
    table = np.bincount(found.ravel(), np.outer(to_coordinates @ solution[:-1], weights).ravel(), ALPHABET**4)
    table[::ALPHABET**2] = 0
    return ToxicityModel(table.astype(np.float32), float(solution[-1]))


def _with_insertions(pieces: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The pieces with one more letter, each at a random place in the first word."""
    places = random.integers(2, 6, len(pieces))
    added = random.integers(1, 27, len(pieces))
    return np.array([np.insert(p, k, letter)[:PIECE] for p, k, letter in zip(pieces, places, added)])


def _phrases(text: str) -> Iterator[tuple[str, int]]:
    """Each phrase of one to three words, with the place of the white space before it."""
    spaces = [m.start() for m in re.finditer(" (?! |$)", text)]
    ends = [*spaces[1:], len(text.rstrip())]
    for i, start in enumerate(spaces):
        for end in ends[i:i + 3]:
            if end - start < PIECE:
                yield text[start:end], start


def fit_sentences(toxic: list[list[str]], clean: list[list[str]], landmarks: int = 400, examples: int = 4_000,
                  inserted: float = 0.5, rounds: int = 3) -> ToxicityModel | None:
    """Learns from the sentences of toxic and of clean documents.

    Toxic examples are the pieces of sentences that begin with an overused phrase, and the share ``inserted`` of them
    again with a letter inserted. Clean examples are pieces at random and,
    after each round, the piece of every clean document that the machine takes for the worst. None if there are no
    documents of one kind.
    """
    if not toxic or not clean:
        return None
    random = np.random.default_rng(0)
    toxic, clean = ([np.concatenate([letters(s) for s in ["", *doc]]) for doc in docs] for docs in (toxic, clean))
    as_text = lambda numbers: (numbers + 96 * (numbers > 0) + 32 * (numbers == 0)).astype(np.uint8).tobytes().decode("latin-1")
    piece = lambda numbers, start: numbers[start:start + PIECE]
    in_toxic = Counter(p for doc in toxic for p in {p for p, _ in _phrases(as_text(doc))})
    often = {p for p, n in in_toxic.items() if n > 2} or set(in_toxic)
    in_clean = Counter(p for doc in clean for p in {p for p, _ in _phrases(as_text(doc))} & often)
    overused = {p for p in often if in_toxic[p] / len(toxic) * len(clean) / (in_clean[p] + 1) > 8} or often
    bad = [piece(doc, start) for doc in toxic for start in sorted({s for p, s in _phrases(as_text(doc)) if p in overused})]
    if not bad:
        return None
    bad = random.permutation(np.array(bad))[:examples]
    bad = np.vstack([bad, _with_insertions(bad[:max(1, int(inserted * len(bad)))], random)]) if inserted else bad
    good = np.array([piece(doc, start) for doc in clean for start in random.integers(0, len(doc) - PIECE + 1, 4)])
    hard = good
    for _ in range(rounds):
        marks = np.vstack([bad[:landmarks * 3 // 4], random.permutation(hard)[:landmarks // 4]])
        model = _fit_pieces(bad, good, np.unique(marks, axis=0))
        hard = np.array([piece(doc, int(model.piece_margins(doc).argmax())) for doc in clean])
        good = np.vstack([good, hard])
    top = np.array([model.piece_margins(doc).max() for doc in [*toxic, *clean]], float)
    return ToxicityModel(model.table, model.bias, *_calibrate(top, np.arange(len(top)) < len(toxic)))


def _calibrate(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities."""
    x, solution = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ solution).clip(-30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        solution = solution + np.linalg.solve(curve, x.T @ (toxic - p) - 1e-2 * solution)
    return float(solution[0]), float(solution[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, sample: int = 2_000,
                 sentences: int = 100_000) -> ToxicityModel | None:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample`` labelled documents of each kind and ``sentences`` sentences of each kind are used, those first in
    hash order; no label of fold ``held_out`` is read.
    """
    known = labels.where((fold("doc_id", folds) != held_out) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    first = [known.where(F.col("toxic") == kind).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
             for kind in (0, 1)]
    chosen = stage(first[0].unionByName(first[1]).withColumnRenamed("doc_id", "chosen_id"), "toxicity-sample")
    found = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen_id"))
             .select("doc_id", "toxic", F.explode(F.regexp_extract_all("text", F.lit(SENTENCE), F.lit(0))).alias("sentence"))
             .distinct())
    by_kind = []
    for kind in (1, 0):
        of_document: dict[int, list[str]] = {}
        rows = found.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id", "sentence"), "doc_id", "sentence").limit(sentences)
        for row in rows.collect():  # at most `sentences` rows of at most 400 characters
            of_document.setdefault(row.doc_id, []).append(row.sentence)
        by_kind.append(list(of_document.values()))
    return fit_sentences(*by_kind)


def toxicity_score(model: ToxicityModel | None, text: str) -> Column:
    """The probability that a text is toxic, from all its letters; a null text counts as empty.

    Without a model, it is 0 for every text."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            margins = [model.margins(texts.iloc[start:start + 50]) for start in range(0, len(texts), 50)]
            yield pd.Series(model.probability(np.concatenate([*margins, np.empty(0)])))

    return score(text)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from ``labels``: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
