"""The corpus operators applied to the whole tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonlens.llm import exact_copies as copies
from wonlens.llm import block_labeller, metric_join, mixing, nearest, packing, quality, simhash, token_files, url_rules, web_archive
from wonlens.llm.storage import stored
from wonlens.session import new_output_dir
from wonlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list where each lies: doc_id, start, n_tokens, ids_crc32."""
    path = new_output_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_file(), end_id=1, length=CAPACITY)
    return token_files.document_index(spark, path)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer: doc_id, fingerprint, component_id."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: doc_id, keep_id, group_size, kept, text_sha256."""
    return copies.exact_copies(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document: doc_id, size, source_size, target, taken."""
    return mixing.mixture(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    path = new_output_dir(spark, "web_archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule: page_id, host, path, rule, verdict."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, url_rules.RULES_SCHEMA))


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer or tokenizer_file(), end_id=0, capacity=CAPACITY)
    return packing.pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), CAPACITY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the heuristically taught classifier: doc_id, quality, keep."""
    return quality.score_quality(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of all pages: page_id, url, text, n_chars."""
    return block_labeller.main_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one: query_id, rank, vec_id, score."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of each label: vec_id, n_links, component_id, kept."""
    return metric_join.near_vectors(read_table(spark, folder, "embeddings"), least=0.93)
