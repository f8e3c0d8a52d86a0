"""Exact duplicates: texts that are equal once white space is removed, found with a cuckoo-filter index of live digests."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonlens.llm.storage import row_key, rows_with_keys, stored

#: Keys that one index holds at most before it hands on what it has; about 400 bytes each.
KEYS_PER_TASK = 500_000


class DigestIndex:
    """A cuckoo filter over digests, beside buckets that hold the digests themselves and a value each.

    The filter keeps a 16-bit tag per digest in one of two buckets of four
    slots. A digest whose tag is in neither is surely new; a tag that matches
    is verified against the digest stored for that slot, so the answers are
    exact. When an insertion finds no free slot, the table doubles and is
    filled again from the stored digests.
    """

    SLOTS = 4
    KICKS = 100

    def __init__(self, buckets: int = 256):
        self.digests: list[bytes | None] = []
        self.values: list = []
        self._free: list[int] = []
        self._random = Random(0)
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = [0] * (buckets * self.SLOTS)
        self._rows = [0] * (buckets * self.SLOTS)

    def __len__(self) -> int:
        return len(self.digests) - len(self._free)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int | None:
        tag = int.from_bytes(digest[:2], "little") or 1
        bucket = int.from_bytes(digest[2:10], "little") & self._mask
        for start in (bucket * self.SLOTS, self._other(bucket, tag) * self.SLOTS):
            for slot in range(start, start + self.SLOTS):
                if self._tags[slot] == tag and self.digests[self._rows[slot]] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> int | None:
        """The row of a live digest in ``digests`` and ``values``, or None."""
        slot = self._slot(digest)
        return None if slot is None else self._rows[slot]

    def _place(self, row: int) -> bool:
        digest = self.digests[row]
        tag = int.from_bytes(digest[:2], "little") or 1
        bucket = int.from_bytes(digest[2:10], "little") & self._mask
        for _ in range(self.KICKS):
            for start in (bucket * self.SLOTS, self._other(bucket, tag) * self.SLOTS):
                for slot in range(start, start + self.SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._rows[slot] = tag, row
                        return True
            slot = bucket * self.SLOTS + self._random.randrange(self.SLOTS)
            self._tags[slot], tag = tag, self._tags[slot]
            self._rows[slot], row = row, self._rows[slot]
            bucket = self._other(bucket, tag)
        return False

    def add(self, digest: bytes, value) -> None:
        """Insert a digest that is not live yet."""
        if self._free:
            row = self._free.pop()
            self.digests[row], self.values[row] = digest, value
        else:
            row = len(self.digests)
            self.digests.append(digest)
            self.values.append(value)
        if not self._place(row):
            self._grow()

    def _grow(self) -> None:
        buckets = 2 * (self._mask + 1)
        while True:
            self._empty(buckets)
            if all(self._place(row) for row, digest in enumerate(self.digests) if digest is not None):
                return
            buckets *= 2

    def remove(self, digest: bytes) -> bool:
        """Delete a live digest; False if it is not there."""
        slot = self._slot(digest)
        if slot is None:
            return False
        row = self._rows[slot]
        self._tags[slot] = 0
        self.digests[row] = self.values[row] = None
        self._free.append(row)
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return ((d, v) for d, v in zip(self.digests, self.values, strict=True) if d is not None)


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without the characters U+0020 and U+0009 to U+000D; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


GROUPS = pa.schema([("digest", pa.binary()), ("chars", pa.int64()), ("keep_id", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("group_size", pa.int64())])
GROUPS_DDL = "digest binary, chars long, keep_id long, high long, low long, group_size long"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digest: the longest original text stays, then the smallest doc_id, then the smallest row key; sizes add up."""
    index = DigestIndex()

    def close() -> Iterator[pa.RecordBatch]:
        rows = [(digest, -chars, None if no_id else doc_id, high, low, size) for digest, ((chars, no_id, doc_id, high, low), size) in index.items()]
        for i in range(0, len(rows), 10_000):
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows[i : i + 10_000]), GROUPS)], schema=GROUPS)

    for batch in batches:
        for digest, chars, doc_id, high, low, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rank = (-chars, doc_id is None, doc_id or 0, high, low)
            at = index.find(digest)
            if at is None:
                index.add(digest, (rank, size))
            else:
                best, before = index.values[at]
                index.values[at] = (min(best, rank), before + size)
        if len(index) >= KEYS_PER_TASK:
            yield from close()
            index = DigestIndex()
    yield from close()


def _groups(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, high, low, group_size) of each digest, from rows (digest, chars, doc_id, high, low): which row stays, and how many there are.

    Each task first merges its own rows in an index, so a text that makes up a
    large part of the table sends one row per task. The merged rows meet by
    digest, in as many tasks as the number of rows asks for.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // KEYS_PER_TASK) * 2)
    merged = rows.withColumn("size", F.lit(1).cast("long")).mapInArrow(_merge, GROUPS_DDL)
    groups = merged.repartition(parts, "digest").mapInArrow(_merge, GROUPS_DDL)
    # An index that had to close early leaves a digest in two rows; this grouping is over at most a few rows each.
    best = F.min_by(F.struct("keep_id", "high", "low"), F.struct(-F.col("chars"), F.col("keep_id").isNull(), "keep_id", "high", "low"))
    return groups.groupBy("digest").agg(best.alias("best"), F.sum("group_size").alias("group_size")).select("digest", "best.*", "group_size")


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row, dropped ones too.

    Of equal texts, the one with the most code points before removing white
    space stays, then the smallest doc_id; a null doc_id comes last. Null and
    blank texts are equal to the empty text. Repeated rows count as copies.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("chars"), F.unhex(text_digest(text)).alias("digest")), "digests")
    none = F.lit(0).cast("long")
    # Stored, so that Spark can split the join where one digest has very many rows.
    groups = stored(_groups(rows.select("digest", "chars", "doc_id", none.alias("high"), none.alias("low"))).drop("high", "low"), "copy_groups")
    joined = rows.join(groups, "digest")
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text: the row with the most code points, then the smallest doc_id; a null doc_id comes last.

    Rows are told apart by their text alone, so different texts all stay, even
    where they share a doc_id or have none.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.unhex(text_digest(text)).alias("digest"), F.length(text).cast("long").alias("chars"), docs["doc_id"].cast("long").alias("doc_id"), *row_key(docs))
    return rows_with_keys(docs, _groups(stored(rows, "digests")).select("high", "low"))
