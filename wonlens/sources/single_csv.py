"""One CSV file of any size, read by as many tasks as it has splits.

Landed files are judged as whole rows (see ``csv_files``). A file too large for
that is read line by line instead, with the same rules and verdicts.

Where fields may hold line ends, a split can begin in the middle of a record.
Whether it does follows from the number of quotes before it: within a quoted
field that number is odd. So a first pass counts the quotes of each split, and a
second joins lines to records, each split knowing how it begins. Only the
records that cross a split are put together from pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wonlens.schema import REQUIRED_CSV_COLUMNS, SALE_COLUMNS
from wonlens.session import new_output_dir
from wonlens.sources.csv_files import is_number, split_fields, typed

#: What a text is to its record: the continuation of one that began in an earlier split, all of it, or a beginning that later splits continue.
CONTINUED, WHOLE, BEGUN = 0, 1, 2


def _text(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise OSError(f"no such file: {path}") from exc
        raise


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(split, number, value): the records of the CSV file at ``path``, whose quoted fields may hold line ends.

    ``split`` and ``number`` give their order. Quotes stand only around fields and doubled
    within them. ValueError if the file ends inside a quoted field. The records
    are written once and read back, so later passes need not join lines again.
    """
    lines = _text(spark, path).select("value", F.col("_metadata.file_block_start").alias("split"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    counted = sorted(lines.groupBy("split").agg(F.sum(quotes)).collect())  # one row per split
    inside, total = {}, 0
    for split, count in counted:
        inside[split] = total % 2 == 1
        total += count
    if total % 2:
        raise ValueError(f"{path}: malformed: the file ends inside a quoted field")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number, quoted, continued, held = None, 0, False, False, []

        def ready(texts: pa.Array, role: int) -> pa.RecordBatch:
            nonlocal number, continued
            n = len(texts)
            roles = np.full(n, role, "int32")
            if continued:
                roles[0] = CONTINUED
            columns = [pa.array(np.full(n, split, "int64")), pa.array(np.arange(number, number + n)), pa.array(roles), texts]
            number, continued = number + n, False
            return pa.record_batch(columns, ["split", "number", "role", "value"])

        for batch in batches:
            starts = batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(starts)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                if starts[begin] != split:
                    if held:
                        yield ready(pa.array([b"\n".join(held)], pa.binary()), BEGUN)
                    split, number, held = int(starts[begin]), 0, []
                    continued = quoted = inside[split]
                texts = batch.column(0).slice(begin, end - begin).cast(pa.binary())
                # A record ends with the line after which the number of quotes is even.
                odd = (np.cumsum(pc.count_substring(texts, '"').to_numpy()) + quoted) % 2
                ends = np.flatnonzero(odd == 0) + 1
                if len(ends):
                    first = b"\n".join([*held, *texts.slice(0, ends[0]).to_pylist()])
                    rest = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), texts.slice(ends[0], ends[-1] - ends[0]))
                    yield ready(pa.concat_arrays([pa.array([first], pa.binary()), pc.binary_join(rest, b"\n")]), WHOLE)
                    held = []
                held += texts.slice(ends[-1] if len(ends) else 0).to_pylist()
                quoted = bool(odd[-1])
        if held:
            yield ready(pa.array([b"\n".join(held)], pa.binary()), BEGUN)

    joined = lines.mapInArrow(join, "split long, number long, role int, value binary")
    folder = new_output_dir(spark, "csv_records")
    joined.withColumn("value", F.col("value").cast("string")).write.parquet(folder)
    records = spark.read.schema("split long, number long, role int, value string").parquet(folder)

    # At most two pieces a split. Each beginning starts a record; continuations belong to the one before.
    pieces = records.where(F.col("role") != WHOLE)
    record = F.count_if(F.col("role") == BEGUN).over(Window.orderBy("split", "number"))
    parts = F.sort_array(F.collect_list(F.struct("split", "number", "value")))
    crossing = pieces.withColumn("record", record).groupBy("record").agg(parts.alias("parts"))
    crossing = crossing.select(F.get("parts", F.lit(0))["split"].alias("split"), F.get("parts", F.lit(0))["number"].alias("number"), F.array_join("parts.value", "\n").alias("value"))
    return records.where(F.col("role") == WHOLE).select("split", "number", "value").unionByName(crossing)


def load_single_csv(spark: SparkSession, path: str, line_ends: bool = False) -> DataFrame:
    """Typed sale rows of the CSV file at ``path``, one per record, in no set order.

    With ``line_ends`` quoted fields may hold line ends; without, each line is a
    record, which saves a pass. One pass checks all records first. OSError if the file is absent, ValueError
    naming the problem if it has no data line, is not UTF-8, lacks a required
    column, ends inside a quoted field, or has a record of another width or an amount that is not a number.
    """
    text = csv_records(spark, path) if line_ends else _text(spark, path)
    # UTF-8 is checked on the bytes as read, since string functions put other characters in place of invalid ones.
    lines = text.withColumns({"valid": F.is_valid_utf8("value"), "line": F.regexp_replace("value", "\r\\z", "")}).where("line != ''")
    # Spark lists the splits of a file in order, so the first line is the file's; written records may come in another order.
    first = lines
    if line_ends:
        place = text.where(~F.col("value").isin("", "\r")).agg(F.min(F.struct("split", "number")).alias("place")).first()["place"]
        first = lines.where((F.col("split") == place["split"]) & (F.col("number") == place["number"])) if place else lines
    return _checked_rows(lines, first.select("line", split_fields(F.regexp_replace("line", "^\\ufeff", "")).alias("names")).first(), path)


def _checked_rows(lines: DataFrame, first: Row | None, path: str) -> DataFrame:
    if first is None:
        raise ValueError(f"{path}: empty_file: no line")
    names = first["names"]
    is_header = F.col("line") == F.lit(first["line"])
    split = lines.select("valid", is_header.alias("header"), split_fields(F.col("line")).alias("fields"))

    def field(name: str) -> Column:
        return F.get("fields", F.lit(names.index(name))) if name in names else F.lit(None).cast("string")

    wide = F.size("fields") == len(names)
    found = split.agg(
        F.count("*").alias("lines"),
        F.count_if("header").alias("headers"),
        F.count_if(~F.col("valid")).alias("bad_encoding"),
        F.count_if(~wide & ~F.col("header")).alias("malformed"),
        F.count_if(wide & ~F.col("header") & (field("amount") != "") & ~is_number(field("amount"))).alias("non_numeric"),
    ).first()
    missing = [c for c in REQUIRED_CSV_COLUMNS if c not in names]
    problems = [
        ("bad_encoding", found["bad_encoding"], "lines are not valid UTF-8"),
        ("no_rows", found["lines"] == 1, "there is a header but no data line"),
        ("missing_column", missing, "missing in the header"),
        ("malformed", found["malformed"], f"lines do not have {len(names)} fields"),
        # A header that comes again is a data line whose amount reads "amount".
        ("non_numeric", found["non_numeric"] + found["headers"] - 1, "amounts are not numbers"),
    ]
    for verdict, what, meaning in problems:
        if what:
            raise ValueError(f"{path}: {verdict}: {what} {meaning}")
    return split.where("NOT header").select(*[typed(field(name), kind).alias(name) for name, kind in SALE_COLUMNS])
