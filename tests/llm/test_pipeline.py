"""The whole pipeline on odd documents against plain Python, stage by stage."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_duplicates import components, plain_fingerprint
from wonlens.llm import mixing, quality


def without_copies(rows):
    """The longest row of each text without white space, then that with the smallest id."""
    best = {}
    for row in sorted(rows, key=lambda r: (-len(r[1] or ""), r[0])):
        best.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), row)
    return list(best.values())


def sentences(draw, words):
    text = ["".join(draw.choices("aeiourstln", k=draw.randrange(2, 9))) + "." * (draw.random() < 0.1) for _ in range(words)]
    return " ".join(text) + "."


def plain_documents():
    """Made-up prose with exact and near copies, one of them longer than a sequence."""
    draw = random.Random(8)
    texts = [sentences(draw, draw.choice((30, 150, 600))) for _ in range(60)] + [sentences(draw, 4000)]
    texts += [t.replace(" ", "\n", 3) for t in texts[:5]] + [t + " More." for t in texts[-30:]]
    return [(100 + i, t, "en", ("a", "B", None)[i % 3], len(t), 7) for i, t in enumerate(texts)]


def test_pipeline_on_odd_documents(spark, odd, odd_rows, tokenizer, tmp_path):
    odd_rows = [*odd_rows, *plain_documents()]
    odd = spark.createDataFrame(odd_rows, odd.schema).repartition(3)
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()

    good = {r["doc_id"] for r in quality.score_quality(odd).where("keep").collect()}
    rows = without_copies([r for r in odd_rows if r[0] in good])
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    heads = set(components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2).values())
    rows = [r for r in rows if r[0] in heads]
    assert {100, 160} <= heads and 50 < len(heads) < len(prints) - 5 and len(prints) < len(good) - 3

    taken = mixing.mixture(spark.createDataFrame(rows, odd.schema)).collect()
    times = {r["doc_id"]: r["taken"] // r["size"] for r in taken}
    encoder, tokens, pieces = Tokenizer.from_file(tokenizer), Counter(), Counter()
    for doc_id, text, *_ in rows:
        ids = [*encoder.encode(text, add_special_tokens=False).ids, 0]
        for _ in range(times[doc_id]):
            tokens.update(ids)
            pieces[doc_id] += -(-len(ids) // corpus_pipeline.CAPACITY)
    assert Counter(i for r in sequences for i in np.frombuffer(r["ids"], "<u2").tolist()) == tokens
    assert Counter(i for r in sequences for i in r["doc_ids"]) == +pieces
    assert all(len(r["ids"]) == 2 * r["length"] <= 2 * corpus_pipeline.CAPACITY for r in sequences)
    assert len(sequences) <= 1.1 * tokens.total() / corpus_pipeline.CAPACITY + 1


def test_pipeline_without_documents(spark, none, tmp_path):
    none.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_columns_named_like_those_of_the_stages(spark, odd, odd_rows):
    """Columns called row, document, copies and so on pass through every stage that returns documents."""
    names = ["row", "document", "hash", "copies", "bound", "high", "low", "digest", "chars", "_row", "_copies", "_bound"]
    docs = odd.selectExpr("*", *[f"doc_id + {i} AS {name}" for i, name in enumerate(names)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [*odd.columns, *names]
    assert all(r[name] == r["doc_id"] + i for r in docs.collect() for i, name in enumerate(names))
