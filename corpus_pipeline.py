"""From crawled documents to packed training sequences, in five stages.

Each stage reads the table that the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonlens.llm import exact_copies, mixing, packing, quality, simhash
from wonlens.llm.queries import CAPACITY, tokenizer_file
from wonlens.llm.storage import stored
from wonlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target sizes; one taken twice gives two rows."""
    return mixing.mixed(docs, weights=(5, 2, 1), share=1.5, repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: sequence_id, length, ids (little-endian unsigned 16-bit integers), doc_ids."""
    pieces = stored(packing.token_pieces(docs, tokenizer_file(), end_id=0, capacity=CAPACITY, width=2), "pieces")
    return packing.sequences(packing.pack(pieces, CAPACITY))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
