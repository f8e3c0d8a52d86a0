"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonlens.session import new_output_dir

#: Bytes that a task gathers before it writes them; several tasks share an executor's memory.
ROW_GROUP = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a rerun of the
    steps before. Spark also learns the table's real size, which decides by
    itself whether a later join may broadcast it.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> list[Column]:
    """Two hashes, ``high`` and ``low``, of all that a row holds. Unlike an id, they tell all different rows apart."""
    columns = [F.map_entries(name) if kind.startswith("map<") else docs[name] for name, kind in docs.dtypes]
    return [F.xxhash64(F.lit(name), *columns).alias(name) for name in ("high", "low")]


def rows_with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``keys`` (high, low), which come from ``row_key``. Of equal rows, one is returned."""
    # As a struct, so that no column of the documents clashes with the keys.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), *row_key(docs))
    return rows.join(keys, ["high", "low"], "left_semi").dropDuplicates(["high", "low"]).select("document.*")
