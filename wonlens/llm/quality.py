"""Quality classifier taught by heuristics alone.

Seven simple labellers vote good, bad or nothing on each document. How often
each is right is not known; expectation-maximisation estimates it from how they
agree over the whole corpus, which only needs the number of documents for each
combination of votes. The resulting probabilities label a sample, on which a
linear scorer over hashed word features is trained. The scorer judges all
documents, also those on which few labellers vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.llm.batches import text_slices
from wonlens.llm.storage import stored

GOOD, BAD, NONE = 1, 0, 2
FEATURES = 2048
#: Documents on which the scorer is trained, about; they take 8 KB each on the driver.
TRAINING_DOCUMENTS = 4000
#: Words whose weights a task remembers; about 40 MB.
REMEMBERED_WORDS = 200_000
#: Words of no weight added to each document, so that a text of a few words is not judged by one odd word.
NEUTRAL_WORDS = 10

#: Bytes of a word that count as one; a text without spaces is a single long word.
PIECE = 64

ASCII_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
UPPER_CASE = bytes(range(65, 91))
LETTERS_AND_PROSE_MARKS = ASCII_LETTERS + b"0123456789 \t\r\n.,;:'\"()?!-" + bytes(range(128, 256))
SHAPE = bytes(65 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 48 if 48 <= b < 58 else 97 if b >= 128 or 97 <= b < 123 else b for b in range(256))


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value < good_below else BAD if value > bad_above else NONE


def votes(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """What each labeller says of a document. Texts under five words get no vote but that on symbols."""
    n = len(words)
    symbols = len(text.translate(None, LETTERS_AND_PROSE_MARKS)) / max(1, len(text))
    if n < 5:
        return (_vote(symbols, 0.01, 0.2), *[NONE] * 6)
    letters = len(text) - len(text.translate(None, ASCII_LETTERS))
    capitals = len(text) - len(text.translate(None, UPPER_CASE))
    repeated = sum(map(eq, words, islice(words, 1, None))) / n
    bare = sum(map(bytes.isalpha, words)) / n
    ends = (text.count(b".") + text.count(b"?")) / n
    return (
        _vote(symbols, 0.01, 0.04),
        _vote(capitals / max(1, letters), 0.2, 0.5),
        _vote(repeated, 0.05, 0.3),
        _vote(1 - len(set(words)) / n, 0.7, 0.93),
        _vote(text.count(b"!") / n, 0.1, 0.5),
        _vote(text.count(b"|") / n, 0.02, 0.2),
        BAD if n > 40 and ends < 0.005 else GOOD if bare > 0.5 and ends > 0.01 else NONE,
    )


@dataclass
class VoteModel:
    """Probability of good documents, and each labeller's probability of each vote on bad (row 0) and good ones."""

    good: float
    chances: np.ndarray  # labeller, class, vote

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        given = np.log(self.chances)[np.arange(patterns.shape[1])[None, :, None], np.array([0, 1])[None, None, :], patterns[:, :, None]].sum(axis=1)
        odds = given[:, 1] - given[:, 0] + np.log(self.good / (1 - self.good))
        return 1 / (1 + np.exp(-odds.clip(-500, 500)))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Estimate the labellers' accuracies by expectation-maximisation, starting from the share of good votes."""
    good_votes, bad_votes = (patterns == GOOD).sum(axis=1), (patterns == BAD).sum(axis=1)
    belief = np.where(bad_votes > 0, 0.3, 0.5 + 0.4 * (good_votes > 0)) * (good_votes + 1) / (good_votes + bad_votes + 1)
    model = None
    for _ in range(rounds):
        weight = np.stack([(1 - belief) * counts, belief * counts])
        chances = np.stack([np.stack([(weight * (column == v)).sum(axis=1) for v in (BAD, GOOD, NONE)], axis=1) for column in patterns.T])
        chances = (chances + 0.5) / (chances + 0.5).sum(axis=2, keepdims=True)
        model = VoteModel(float((weight[1].sum() + 1) / (counts.sum() + 2)), chances)
        belief = model.posterior(patterns)
    return model


def pieces(words: list[bytes]) -> list[bytes]:
    """The words, long ones cut into pieces that each count as a word, so that all of a text without spaces is judged."""
    if all(len(word) <= PIECE for word in words):
        return words
    return [word[i : i + PIECE] for word in words for i in range(0, len(word), PIECE)]


def word_features(word: bytes) -> tuple[int, int, int]:
    """Hashed features of a word: itself in lower case, its last three bytes, and its shape (kinds of characters in order)."""
    shape = re.sub(rb"(.)\1+", rb"\1", word.translate(SHAPE), flags=re.DOTALL)
    return tuple(crc32(kind + value) % (FEATURES - 1) + 1 for kind, value in ((b"w", word.lower()), (b"e", word[-3:]), (b"s", shape)))


def document_features(words: list[bytes]) -> np.ndarray:
    """Mean of the words' features, neutral words counted; feature 0 is the share of words that repeat the one before."""
    out, words = np.zeros(FEATURES, np.float32), pieces(words)
    for word, n in Counter(words).items():
        for feature in word_features(word):
            out[feature] += n
    out[0] = sum(map(eq, words, islice(words, 1, None)))
    return out / (len(words) + NEUTRAL_WORDS)


@dataclass
class Scorer:
    """Logistic regression on document features."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a document's words to its probability of being good; it remembers the words' sums of weights."""
        weights, bias = self.weights.tolist(), self.bias

        class Known(dict):
            def __missing__(self, word: bytes) -> float:
                if len(self) >= REMEMBERED_WORDS:
                    self.clear()
                value = self[word] = sum(weights[f] for f in word_features(word))
                return value

        known = Known()

        def score(words: list[bytes]) -> float:
            words = pieces(words)
            repeats = sum(map(eq, words, islice(words, 1, None)))
            total = (sum(map(known.__getitem__, words)) + weights[0] * repeats) / (len(words) + NEUTRAL_WORDS)
            return float(1 / (1 + np.exp(-np.clip(total + bias, -500, 500))))

        return score


def fit_scorer(features: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.3, decay: float = 1e-5) -> Scorer:
    """Fit to probabilities by gradient descent with steps that adapt to each feature."""
    good = good.astype(np.float32)
    weights, bias, seen = np.zeros(features.shape[1], np.float32), np.float32(0), np.full(features.shape[1] + 1, 1e-8, np.float32)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(features @ weights + bias).clip(-50, 50))) - good) / len(good)
        slope = np.append(error @ features + np.float32(decay) * weights, error.sum())
        seen += slope**2
        step = np.float32(rate) * slope / np.sqrt(seen)
        weights, bias = weights - step[:-1], bias - step[-1]
    return Scorer(weights, float(bias))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text or b"" for text in batch.columns[-1].cast(pa.binary()).to_pylist())


def train(docs: DataFrame) -> Scorer | None:
    """Learn from the votes on all documents; None for an empty table."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [sum(v * 3**i for i, v in enumerate(votes(text, text.split()))) for text in _texts(batch)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int32())], ["hash", "pattern"])

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("hash"), "text")
    counted = stored(keyed.mapInArrow(judge, "hash long, pattern int").groupBy("pattern").count(), "vote_patterns")
    rows = counted.collect()  # at most 3 ** 7
    if not rows:
        return None
    codes, counts = np.array([r["pattern"] for r in rows]), np.array([r["count"] for r in rows], float)
    model = fit_votes(codes[:, None] // 3 ** np.arange(7) % 3, counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            split = [(text, text.split()) for text in _texts(batch)]
            if split:
                good = model.posterior(np.array([votes(text, words) for text, words in split]))
                features = [document_features(words).tobytes() for _, words in split]
                yield pa.record_batch([batch.column(0), pa.array(good), pa.array(features, pa.binary())], ["hash", "good", "features"])

    every = max(1, round(counts.sum() / TRAINING_DOCUMENTS))
    sample = keyed.where(F.pmod("hash", F.lit(every)) == 0)
    # A table of few different rows may have none in the sample; then any rows teach.
    for rows in (sample, keyed):
        taught = rows.limit(2 * TRAINING_DOCUMENTS).mapInArrow(describe, "hash long, good double, features binary").collect()
        if taught:
            break
    taught.sort(key=lambda r: (r["hash"], bytes(r["features"])))
    return fit_scorer(np.stack([np.frombuffer(r["features"], np.float32) for r in taught]), np.array([r["good"] for r in taught]))


def score_quality(docs: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """(doc_id, quality, keep) of every row: the probability that the text is good, and whether it is at least one half.

    Null and blank texts have quality 0 and are not kept. Rows with equal texts
    get equal scores, whatever their other columns hold.
    """
    scorer = scorer or train(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = scorer.scorer()
        for batch in text_slices(batches):
            found = [judge(words) if (words := text.split()) else 0.0 for text in _texts(batch)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "quality"])

    if scorer is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("quality"), F.lit(False).alias("keep"))
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, quality double")
    return scored.withColumn("keep", F.col("quality") >= 0.5)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, judged in place without a join."""
    scorer = train(docs)
    if scorer is None:
        return docs

    @F.arrow_udf("boolean")
    def keep(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = scorer.scorer()
        for texts in columns:
            found: list[bool] = []
            for part in text_slices([pa.record_batch([texts], ["text"])], 0):
                found += [bool(words := text.split()) and judge(words) >= 0.5 for text in _texts(part)]
            yield pa.array(found, pa.bool_())

    return docs.where(keep("text"))
