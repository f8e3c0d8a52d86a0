"""Mixing sources to target weights, with documents chosen by thresholds on a hash of their id and text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wonlens.llm.storage import stored

#: Bits of the hash that one histogram resolves: 4096 buckets a source.
BITS = 12
HASH_BITS = 60


def _hash():
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, hash); a null text has size 0."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"), _hash().alias("hash"))


def numbered(df: DataFrame, *order) -> DataFrame:
    """Add ``number``, each row's place from 0 in the given order, without taking all rows through one task."""
    sorted_parts = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "numbered")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    base = sorted_parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return sorted_parts.withColumn("_place", place).join(base, "_part").withColumn("number", F.col("_base") + F.col("_place")).drop("_part", "_place", "_base")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """(source, source_size, target) of every source.

    Sources in code point order, null last, take the ``weights`` in turn. They
    divide ``share`` times the size of all documents; no target exceeds
    ``repeats`` times its source's size, and what is cut off goes to the others
    by weight until none is above.
    """
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(sources.select("source", "source_size", weight.alias("weight"), (F.lit(float(repeats)) * F.col("source_size")).alias("most")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each turn fills at least one more source, or is the last
        is_full = F.col("most") <= level * F.col("weight")
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (share * total - (row[1] or 0.0)) / row[2]
    return sources.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """(source, source_size, target, copies, bound): a source's documents are taken ``copies`` times, and once more if their hash is below ``bound``.

    The bound comes from sums of size by source and hash bucket: the bucket in
    which a source's budget ends is the only one looked at more closely, until
    it holds one document. That document is taken if this comes nearer to the
    target.
    """
    targets = source_targets(sizes, weights, share, repeats)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(targets.withColumn("copies", copies).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "targets")
    open_ranges = targets.select("source", "rest", F.lit(0).cast("long").alias("low"))
    for left in range(HASH_BITS - BITS, -1, -BITS):
        ranges = open_ranges.select(F.col("source").alias("_source"), "rest", "low")
        here = sizes.join(ranges, F.col("source").eqNullSafe(F.col("_source"))).where(f"hash >= low AND hash - low < {1 << (left + BITS)}")
        buckets = here.groupBy("source", "rest", (F.col("low") + F.expr(f"((hash - low) DIV {1 << left}) * {1 << left}")).alias("low")).agg(
            F.sum("size").alias("inside"), F.count("*").alias("documents")
        )
        up_to = F.sum("inside").over(Window.partitionBy("source").orderBy("low"))  # at most 4096 rows a source
        ends = buckets.withColumn("before", up_to - F.col("inside")).where("before <= rest AND rest < before + inside")
        open_ranges = stored(ends.select("source", (F.col("rest") - F.col("before")).alias("rest"), "low", "inside", "documents"), "boundary_buckets")
        if not open_ranges.where("documents > 1").limit(1).count():
            break
    above = F.when(2 * F.col("rest") >= F.col("inside"), F.lit(1 << left)).otherwise(0)
    bounds = open_ranges.select(F.col("source").alias("_source"), (F.col("low") + above).alias("bound"))
    joined = targets.join(bounds, F.col("source").eqNullSafe(F.col("_source")), "left")
    return stored(joined.select("source", "source_size", "target", "copies", F.when(F.col("copies") < repeats, F.coalesce("bound", F.lit(0))).otherwise(0).alias("bound")), "mixing_plan")


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row: the words of each document that the mix takes, repeats counted.

    A document is taken whole, up to ``repeats`` times. The choice depends on
    doc_id and text alone, so reruns agree; rows that share both are taken together.
    Null texts have size 0, null sources are a source of their own, and an
    empty table gives an empty result.
    """
    sizes = stored(document_sizes(docs), "document_sizes")
    plan = mixing_plan(sizes, weights, share, repeats).withColumnRenamed("source", "_source")
    times = F.col("copies") + (F.col("hash") < F.col("bound")).cast("long")
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The rows of ``docs`` that the mix takes, a row for each time."""
    plan = mixing_plan(stored(document_sizes(docs), "document_sizes"), weights, share, repeats)
    # As a struct, so that no column of the documents clashes with the plan's.
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("source").alias("of"), _hash().alias("hash"))
    times = (F.col("copies") + (F.col("hash") < F.col("bound")).cast("long")).cast("int")
    joined = rows.join(plan, F.col("of").eqNullSafe(F.col("source")))
    return joined.select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")
