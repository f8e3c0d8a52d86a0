"""Near-duplicates by SimHash: fingerprints of word shingles that differ in at most two bits.

Comparing all fingerprints is out of reach, so each is mapped to the numbers of
set bits in its 16 segments of four bits. Two fingerprints that differ in two
bits lie at most two steps apart in that space (Manhattan distance bounds the
bit distance from below), so both lie at most one step from some common grid
cell. A fingerprint therefore joins 33 cells at most, and cells that hold one
fingerprint only are out.

What remains is verified exactly, again without pairs: within a cell, two
fingerprints differ in at most two bits exactly if some value differs from each
of them in at most one bit. Equal values meet by an ordinary grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wonlens.llm.batches import text_slices
from wonlens.llm.components import connected_components
from wonlens.llm.storage import row_key, rows_with_keys, stored

SEED = 42
SEGMENTS = 16
#: Shingles turned into bits at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the hashes of all word shingles.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; without words the result is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashed = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashed), CHUNK):
        bits = np.unpackbits(hashed[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view("<i8")[0])


def _printed(texts: DataFrame, shingle: int) -> DataFrame:
    """``texts`` with the fingerprint (a signed long) in place of its last column, the text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, -1):
            found = [fingerprint(text, shingle) for text in batch.columns[-1].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.int64())], [*batch.schema.names[:-1], "fingerprint"])

    return texts.mapInArrow(compute, StructType(texts.schema.fields[:-1]).add("fingerprint", "long"))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""
    return _printed(docs.select(F.col("doc_id").cast("long"), "text"), shingle)


def _ones(segment: int) -> Column:
    return F.bit_count(F.shiftrightunsigned("fingerprint", 4 * segment).bitwiseAND(15)).cast("long")


def _cells() -> Column:
    """The grid cells at most one step away: (cell, segment, step), a count taking three bits of the cell's number."""
    own = sum((F.shiftleft(_ones(i), 3 * i) for i in range(1, SEGMENTS)), _ones(0))
    steps = [F.struct(own.alias("cell"), F.lit(0).alias("segment"), F.lit(0).alias("step"))]
    for i in range(SEGMENTS):
        for step, inside in ((1, _ones(i) < 4), (-1, _ones(i) > 0)):
            steps.append(F.when(inside, F.struct((own + F.lit(step << 3 * i)).alias("cell"), F.lit(i).alias("segment"), F.lit(step).alias("step"))))
    return F.array_compact(F.array(*steps))


def _values_in_cell() -> Column:
    """The values in a cell that differ from the fingerprint in at most one bit."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), F.col("segment") * 4 + b))
    flipped = F.filter(bits, lambda bit: (F.col("fingerprint").bitwiseAND(bit) == 0) == (F.col("step") == 1))
    return F.when(F.col("step") == 0, F.array("fingerprint")).otherwise(F.transform(flipped, lambda bit: F.col("fingerprint").bitwiseXOR(bit)))


def near_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart. ``nodes``: distinct ``fingerprint`` with a ``node``."""
    cells = nodes.select("node", "fingerprint", F.inline(_cells()))
    shared = cells.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("cell")
    # Spark takes the cells to be as small as the fingerprints they come from, and would send all of them to every task.
    values = cells.join(shared.hint("merge"), "cell").select("node", F.explode(_values_in_cell()).alias("value"))
    # At most 65 fingerprints meet in a value, so these groups are small.
    return values.groupBy("value").agg(F.min("node").alias("a"), F.collect_set("node").alias("all")).select("a", F.explode("all").alias("b")).where("a < b")


def _groups(prints: DataFrame, first: Column) -> DataFrame:
    """(fingerprint, group, first) of every distinct fingerprint, with the least ``first`` among its rows.

    Fingerprints linked directly or in steps form a group, named by its smallest
    fingerprint. Names do not come from doc_id, which rows may share or lack.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    nodes = stored(distinct.withColumn("node", F.col("fingerprint")), "distinct_fingerprints")
    found = connected_components(near_links(nodes.select("node", "fingerprint")))
    return nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"), "first")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints at most two bits apart, directly or in steps.

    component_id is the smallest doc_id reachable. Null and blank texts have
    fingerprint zero and link like any other. Rows that share a doc_id each get
    a row; a row without doc_id links others, but gets no component itself. An
    empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    groups = stored(_groups(prints, F.col("doc_id")), "fingerprint_groups")
    # Stored, so that Spark can split the join where one group has very many fingerprints.
    names = stored(groups.groupBy("group").agg(F.min("first").alias("component_id")), "group_names")
    # Both tables grow with the documents, so neither is sent to every task.
    named = groups.join(names.hint("merge"), "group").select("fingerprint", "component_id")
    joined = prints.join(named.hint("merge"), "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest doc_id; a null doc_id comes last."""
    keyed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), *row_key(docs), docs["text"].alias("text"))
    prints = stored(_printed(keyed, shingle), "fingerprints")
    # Among equal ids the hash of the row decides, so that reruns agree.
    groups = _groups(prints, F.struct(F.col("doc_id").isNull(), "doc_id", "high", "low"))
    stays = groups.groupBy("group").agg(F.min("first").alias("first")).select("first.high", "first.low")
    return rows_with_keys(docs, stays)
