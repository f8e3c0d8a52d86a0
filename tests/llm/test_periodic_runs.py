"""Run detection against a search of all periods, and its use on odd documents."""

from __future__ import annotations

import random

import numpy as np

from wonlens.llm.periodic_runs import SquareCatcher, collapse_runs, text_runs


def all_runs(words):
    """(start, length, period) by trying every period at every word."""
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def repetitive(draw):
    """Words from a small or large vocabulary, with up to two stretches that repeat themselves."""
    n, kinds = draw.randrange(90), draw.choice((1, 2, 3, 20))
    words = [draw.randrange(kinds) for _ in range(n)]
    for _ in range(draw.randrange(3)):
        start, period = draw.randrange(n + 1), draw.randrange(1, 12)
        for i in range(start + period, min(n, start + draw.randrange(70))):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(1)
    for _ in range(1500):
        words = repetitive(draw)
        assert text_runs([b"%d" % w for w in words]) == all_runs(words)


def test_words_may_arrive_in_parts():
    draw = random.Random(2)
    for _ in range(500):
        words, catcher, at = repetitive(draw), SquareCatcher(), 0
        while at < len(words):
            step = draw.randrange(1, 30)
            catcher.append(np.array(words[at : at + step]))
            at += step
        assert catcher.runs() == all_runs(words)


def test_long_texts():
    assert text_runs([b"na"] * 300_000) == [(0, 300_000, 1)]
    assert text_runs([b"%d" % (i % 50_000) for i in range(250_001)]) == [(0, 250_001, 50_000)]


def test_odd_documents(odd, odd_rows, none):
    rows = [(1, "so la la la la la la la mi"), (1, "so la la la la la la la mi"), (None, "a b\ta  b a\nb a b a"), (3, None), (4, " \n ")]
    found = {(r["doc_id"], r["text"]): [tuple(x) for x in r["runs"]] for r in collapse_runs(odd.sparkSession.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "so la mi"): [(1, 7, 1)], (None, "a b"): [(0, 9, 2)], (3, ""): [], (4, ""): []}
    assert sorted(r["doc_id"] for r in collapse_runs(odd).collect()) == sorted(r[0] for r in odd_rows)
    assert collapse_runs(none).collect() == []
