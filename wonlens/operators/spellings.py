"""Labels that are spelled in several ways and so split one group into many."""

from __future__ import annotations

from collections.abc import Sequence
from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Largest size of the spellings that are sent to every task.
BROADCAST_BYTES = 32 << 20


def plain_spelling(label: str) -> str:
    """The form that all spellings of a label share: composed, without outer white space, in lower case."""
    return normalize("NFC", label).strip(WHITE_SPACE).lower()


@F.pandas_udf(StringType())
def _plain(labels: pd.Series) -> pd.Series:
    return labels.map(plain_spelling, na_action="ignore")


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, spelling, label, rows) of each spelling to replace, ``label`` being its family's most frequent one.

    Rows are first counted per combination of labels, so that only distinct
    labels, not rows, reach Python.
    """
    combined = df.groupBy(*columns).count()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    spellings = (
        combined.select(F.inline(cells), "count")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.sum("count").alias("rows"))
        .withColumn("family", _plain("spelling"))
    )
    by_use = Window.partitionBy("column_name", "family").orderBy(F.desc("rows"), "spelling")
    return spellings.withColumn("label", F.first("spelling").over(by_use)).where("spelling != label").select("column_name", "spelling", "label", "rows")


def unify_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with every spelling in ``columns`` replaced by its family's label. Nulls stay.

    Spellings to replace are few unless labels are free text. Their size is
    measured, and up to ``BROADCAST_BYTES`` they go to every task, so that the
    rows are not shuffled by label; beyond, Spark joins them as it sees fit.
    """
    variants = label_variants(df, columns)
    size = variants.agg(F.sum(F.octet_length("spelling") + F.octet_length("label") + 100)).first()[0] or 0
    for c in columns:
        names = variants.where(F.col("column_name") == c).select(F.col("spelling").alias("_spelling"), F.col("label").alias("_label"))
        names = F.broadcast(names) if size <= BROADCAST_BYTES else names
        df = df.join(names, F.col(c) == F.col("_spelling"), "left").withColumn(c, F.coalesce("_label", c)).drop("_spelling", "_label")
    return df
