"""Stretches of a text that repeat the same few words over and over, found while the words arrive.

A square is a sequence of words that comes twice in a row. At every size 2h (a
power of two) each completed block of 2h words, starting at a multiple of h, is
a catcher: it waits for its own words to come again at a distance from h to 2h
words, which makes a square. Each new word completes one suffix of every size,
and that suffix is compared with exactly one catcher, so a text of n words takes
about n log n comparisons. A run of at least four periods always holds a whole
catcher and its repetition.

Suffixes are compared by hash, then word by word where the hashes agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.llm.batches import text_slices

#: Odd 64-bit numbers that mix word numbers and halves of a suffix into hashes.
WORD, FIRST_HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: A run has at least so many periods and so many words.
PERIODS, WORDS = 4, 6


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    n = min(len(a), len(b))
    at, size = 0, 16
    while at < n:
        differ = a[at : min(n, at + size)] != b[at : min(n, at + size)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return n


class SquareCatcher:
    """Finds the periodic stretches of a sequence of word numbers, which may arrive in several parts."""

    def __init__(self):
        self.words = np.zeros(0, np.int64)
        self._stretches: list[list[int]] = []  # start, end, period
        self._tails: list[np.ndarray] = []  # by size: hashes of the last suffixes, which later words still need

    def append(self, words: np.ndarray) -> None:
        """Advance all comparisons by the next words."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words]) if old else np.asarray(words, np.int64)
        for stretch in self._stretches:
            if stretch[1] == old:
                stretch[1] += _agree(self.words[old - stretch[2] :], self.words[old:])
        waiting = sorted(self._stretches, key=lambda x: -x[2])
        reach: np.ndarray | None = None  # for each word the furthest end of a stretch that holds it
        hashes, first, size = self.words[old:].astype(np.uint64) * WORD, old, 1
        for level in count():
            # hashes[i] stands for the ``size`` words from first + i on; those before it are in the tail.
            if level == len(self._tails):
                self._tails.append(hashes[:0])
            tail = self._tails[level]
            known, origin = (np.concatenate([tail, hashes]), first - len(tail)) if len(tail) else (hashes, first)
            if size > 1:
                half = size // 2
                begins = np.arange(max(first, half), first + len(hashes))
                catchers = ((begins >> (level - 1)) - 1) << (level - 1)
                hit = np.flatnonzero(known[begins - origin] == known[catchers - origin])
                if len(hit):
                    begins, catchers = begins[hit], catchers[hit]
                    if reach is None:
                        reach = np.zeros(len(self.words), np.int64)
                    while waiting and waiting[-1][2] < size:
                        start, end, _ = waiting.pop()
                        np.maximum(reach[start:end], end, out=reach[start:end])
                    self._merge(begins, catchers, size, reach)
            self._tails[level] = known[-2 * size :].copy()
            last = first + len(hashes) - size
            first = max(0, first - size)
            if last <= first:
                return
            hashes = known[first - origin : last - origin] * FIRST_HALF + known[first + size - origin : last + size - origin]
            size *= 2

    def _merge(self, begins: np.ndarray, catchers: np.ndarray, size: int, reach: np.ndarray) -> None:
        """Extend new squares to stretches. A square inside a stretch of a shorter or equal period belongs to that."""
        new = reach[catchers] < begins + size
        for begin, catcher in zip(begins[new].tolist(), catchers[new].tolist()):
            if reach[catcher] >= begin + size:
                continue
            period = begin - catcher
            after = _agree(self.words[catcher:], self.words[begin:])
            if after < size:  # only the hashes were equal
                continue
            before = _agree(self.words[:catcher][::-1], self.words[:begin][::-1])
            start, end = catcher - before, begin + after
            self._stretches.append([start, end, period])
            np.maximum(reach[start:end], end, out=reach[start:end])

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, by start, then period."""
        return sorted((s, e - s, p) for s, e, p in self._stretches if e - s >= max(WORDS, PERIODS * p))


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a text."""
    if len(words) < WORDS:
        return []
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    catcher = SquareCatcher()
    catcher.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return catcher.runs()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that a run repeats after its first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep).tolist())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text) of every row: where the text repeats itself at once, and the text with one period of each run.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. A run is a
    stretch of words with a smallest period (words that far apart are equal) of
    which it holds at least four, six words at least, and which neither
    neighbour extends. ``runs`` lists start (number of its first word, from 0),
    length and period by start, then period; runs may overlap. Words are
    separated by ASCII white space. Null and blank texts give no runs and an
    empty text. Repeated rows each get a row, an empty table gives none.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, texts = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                runs = text_runs(words)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(collapsed(words, runs))
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)
