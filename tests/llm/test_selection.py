"""Source mixing and the quality classifier."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wonlens.llm import mixing, quality
from wonlens.sources.tables import read_table


def test_mix_comes_near_its_targets(odd, odd_rows):
    rows = mixing.mixture(odd).collect()
    source = {r[0]: r[3] for r in odd_rows}
    size, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        s = source[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        largest[s] = max(largest[s], r["size"])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert len(rows) == len(odd_rows) and list(sorted(size, key=lambda s: (s is None, s or ""))) == ["B", "a", "é", None]
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in size)
    weights = {"B": 5, "a": 2, "é": 1, None: 5}
    # Sources below their limit share by weight; the others are at twice their size.
    levels = {round(target[s] / weights[s], 6) for s in size if target[s] < 2 * size[s] - 1e-6}
    assert len(levels) <= 1 and all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixture(odd.repartition(7)).collect()))
    mixed = Counter(r["doc_id"] for r in mixing.mixed(odd).collect())
    copies = Counter()
    for r in rows:
        copies[r["doc_id"]] += r["taken"] // r["size"] if r["size"] else 0
    assert all(mixed[i] == n for i, n in copies.items() if n)


def test_rows_without_id_are_chosen_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"ten words of text {i} with a few more here", "a") for i in range(80)], "doc_id long, text string, source string")
    rows = mixing.mixture(docs).collect()
    assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 10
    assert mixing.mixed(docs).count() * 10 == sum(r["taken"] for r in rows)


def test_empty_mix(none):
    assert mixing.mixture(none).count() == 0 and mixing.mixed(none).count() == 0


def test_classifier_agrees_with_labels_it_has_not_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    judged = quality.score_quality(read_table(spark, folder, "documents")).join(labels, "doc_id").groupBy("good", "keep").count()
    counts = {(r["good"], r["keep"]): r["count"] for r in judged.collect()}
    assert counts[1, True] / (counts[1, True] + counts.get((1, False), 0)) > 0.99
    assert counts[0, False] / (counts[0, False] + counts.get((0, True), 0)) > 0.95


def test_all_of_a_text_without_spaces_is_judged():
    start, rest = b"a" * quality.PIECE, b"#1" * (quality.PIECE // 2)
    assert (quality.document_features([start + rest]) == quality.document_features([start, rest])).all()


def test_classifier_learns_from_rows_without_id(spark):
    text = F.concat(F.lit("The plain sentence with the number "), F.col("id"), F.lit(" ends here. Another one follows it."))
    docs = spark.range(16_000).select(F.lit(None).cast("long").alias("doc_id"), text.alias("text"))
    assert quality.score_quality(docs).where("quality > 0").count() == 16_000
    assert quality.train(docs.withColumn("text", F.lit("The same sentence in every row."))) is not None


def test_classifier_on_odd_rows(odd, odd_rows, none):
    rows = quality.score_quality(odd).collect()
    assert len(rows) == len(odd_rows) and {r["doc_id"] for r in rows if r["quality"] == 0} >= {40, 41, 42}
    assert quality.good_documents(odd).columns == odd.columns
    assert quality.score_quality(none).count() == 0 and quality.good_documents(none).count() == 0
