"""Packing documents into sequences of a fixed number of tokens, leaving as little room as possible.

Lengths are whole numbers up to the capacity, so the packing is planned on the
number of pieces of each length. That table has at most one row per length
however large the corpus is. The plan puts runs of equal pieces into runs of
equal sequences; each piece then finds its place by its number among the pieces
of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wonlens.llm.batches import text_slices
from wonlens.llm.storage import stored
from wonlens.llm.tokens import little_endian, text_encoder

#: Pieces numbered together, on average; equal lengths are split by hash into groups of this order.
GROUP = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, width: int = 4) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's ids and ``end_id``, cut only where longer than ``capacity``.

    ids are little-endian unsigned integers of ``width`` bytes; two are enough
    for most vocabularies, and an id beyond them is an error. A null text counts as empty and is
    one piece holding the end id.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = little_endian([end_id])
        if max(encoder.tokenizer.get_vocab_size() - 1, end_id) >= 256**width:
            raise ValueError(f"the vocabulary has ids that {width} bytes do not hold")
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                ids = np.frombuffer(encoder(text) + end, "<u4").astype(f"<u{width}", copy=False)
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc_id, piece, at, len(part), part.tobytes()))
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Rows (length, first number, first sequence, offset): pieces of a length from a number on go to consecutive sequences from the first.

    Pieces above a third of the capacity come first, longest first: at most two
    fit into a sequence, so each takes the longest partner that still fits.
    Shorter pieces follow, longest first, into the sequences with the least
    sufficient room, and open new ones only when none has room.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by tokens left: (first sequence, how many)
    rooms: list[int] = []

    def put(length: int, first: int, n: int, free: int) -> None:
        """Put n pieces into n sequences that have ``free`` tokens left."""
        runs.append((length, placed[length], first, capacity - free))
        placed[length] += n
        left[length] -= n
        if free > length:
            if not room[free - length]:
                insort(rooms, free - length)
            room[free - length].append((first, n))

    def take(free: int, n: int) -> tuple[int, int]:
        """Up to n sequences with ``free`` tokens left."""
        first, there = room[free].pop()
        if there > n:
            room[free].append((first + n, there - n))
        elif not room[free]:
            rooms.pop(bisect_left(rooms, free))
        return first, min(n, there)

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= capacity - length and left[x] > (x == length)), None)
            n = left[length] if partner is None else min(left[length], left[partner]) if partner != length else left[length] // 2
            put(length, sequences, n, capacity)
            if partner is not None:
                put(partner, *take(capacity - length, n), capacity - length)
            sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                put(length, *take(free, left[length]), free)
            else:
                n = -(-left[length] // (capacity // length))
                put(length, sequences, n, capacity)
                sequences += n
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, which needs doc_id, piece and a ``length`` from 1 to ``capacity``.

    ``pieces`` is read several times and should be a stored table. An empty
    table stays empty; repeated rows are packed like any others.
    """
    groups = -(-pieces.count() // GROUP) + 63
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    sizes = stored(keyed.groupBy("length", "_group").count(), "piece_counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most one row per length
    if not counts:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    runs = np.array(sorted(plan_packing(counts, capacity)), np.int64)
    shift = max(counts.values()).bit_length()
    names = pieces.columns
    keys = (runs[:, 0] << shift) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            at = np.searchsorted(keys, (length << shift) + number, side="right") - 1
            sequence, offset = pa.array(runs[at, 2] + number - runs[at, 1]), pa.array(runs[at, 3])
            yield pa.record_batch([*(batch.column(c) for c in names), sequence, offset], [*names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    nth = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = keyed.withColumn("_nth", nth).join(bases, ["length", "_group"]).withColumn("_number", F.col("_base") + F.col("_nth"))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.select(*names, "_number").mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids, doc_ids): the packed pieces' ids in a row, in the form that they have."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))  # bounded: a sequence holds at most ``capacity`` tokens
    rows = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), inside.alias("inside"))
    ids = F.aggregate(F.col("inside.ids"), F.lit(b""), lambda joined, part: F.concat(joined, part))
    return rows.select("sequence_id", "length", ids.alias("ids"), F.col("inside.doc_id").alias("doc_ids"))
