"""Exact copies, near-duplicates and components against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from wonlens.llm import exact_copies, simhash
from wonlens.llm.components import connected_components


def components(nodes, linked):
    """Smallest node reachable from each node, by searching all pairs."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in name:
            for b in name:
                if linked(a, b) and name[b] < name[a]:
                    name[a], changed = name[b], True
    return name


def test_index_inserts_deletes_and_grows():
    index, live, draw = exact_copies.DigestIndex(buckets=2), {}, random.Random(1)
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for step in range(9000):
        key = draw.choice(keys)
        if index.find(key) is None:
            assert key not in live
            index.add(key, step)
            live[key] = step
        elif draw.random() < 0.5:
            assert index.remove(key) and not index.remove(key)
            del live[key]
    assert dict(index.items()) == live and len(index) == len(live)


def test_exact_copies_match_grouping_by_stripped_text(odd, odd_rows):
    groups = defaultdict(list)
    for r in odd_rows:
        groups[hashlib.sha256((r[1] or "").encode().translate(None, b" \t\n\x0b\x0c\r")).hexdigest()].append((-len(r[1] or ""), r[0]))
    want = [(i, min(rows)[1], len(rows), i == min(rows)[1], digest) for digest, rows in groups.items() for _, i in rows]
    assert sorted(map(tuple, exact_copies.exact_copies(odd).collect())) == sorted(want)
    left = exact_copies.without_copies(odd)
    assert left.columns == odd.columns and sorted(r["doc_id"] for r in left.collect()) == sorted(min(rows)[1] for rows in groups.values())


def test_rows_without_id_are_copies_too(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "ab"), (3, "ab")], "doc_id long, text string")
    assert [tuple(r) for r in exact_copies.without_copies(docs).collect()] == [(None, "a b")]


def test_different_texts_stay_without_or_with_one_id(spark):
    rows = [(None, "alpha"), (None, "beta"), (None, "be ta"), (None, "be ta"), (5, "gamma"), (5, "delta ray"), (5, "gamma"), (4, "delta  ray"), (6, "gam ma")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, exact_copies.without_copies(docs).collect()), key=str)
    assert got == sorted([(None, "alpha"), (None, "be ta"), (4, "delta  ray"), (6, "gam ma")], key=str)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(odd, odd_rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in odd_rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(odd).collect()
    assert len(got) == len(odd_rows)
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {(i, prints[i], want[i]) for i in prints}
    assert {r["doc_id"] for r in simhash.one_of_each(odd).collect()} == set(want.values())


def test_near_copies_with_null_and_repeated_ids(spark):
    base = " ".join(f"word{i}" for i in range(400))
    near = next(t for i in range(400) if 0 < (plain_fingerprint(t := base.replace(f"word{i} ", f"other{i} ")) ^ plain_fingerprint(base)).bit_count() <= 2)
    rows = [(3, near), (7, base), (7, "quite another text"), (None, near + " "), (None, "first text without id"), (None, "second one, unlike it"), (None, "second  one, unlike it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [(r["doc_id"], " ".join(r["text"].split())) for r in simhash.one_of_each(docs).collect()]
    assert sorted(left, key=str) == sorted([(3, near), (7, "quite another text"), (None, "first text without id"), (None, "second one, unlike it")], key=str)
    found = {(r["doc_id"], r["fingerprint"] % 2**64): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[7, plain_fingerprint(base)] == 3 and found[7, plain_fingerprint("quite another text")] == 7


def test_links_lose_no_pair_of_close_fingerprints(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(3):
            value ^= sum({1 << draw.randrange(64), 1 << draw.randrange(64)})
            values.add(value)
    values |= {0, 2**64 - 1, 1, 3 << 62}
    nodes = dict(enumerate(sorted(values)))
    want = components(nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 2)
    table = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in nodes.items()], "node long, fingerprint long")
    got = {r["node"]: r["component"] for r in connected_components(simhash.near_links(table)).collect()}
    assert {i: got.get(i, i) for i in nodes} == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 240)}}


def test_empty_tables_give_empty_results(none):
    assert exact_copies.exact_copies(none).count() == 0 and simhash.near_duplicates(none).count() == 0


def test_cells_of_fingerprints_are_never_broadcast(spark):
    nodes = spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    assert "Broadcast" not in simhash.near_links(nodes)._jdf.queryExecution().executedPlan().toString()


def test_tables_of_groups_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a text of its own {i} {i * i}") for i in range(50)], "doc_id long, text string")
    assert "Broadcast" not in simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
