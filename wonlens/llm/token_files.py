"""Token files: Arrow streams of equal-length sequences, cut from documents in doc_id order.

A file is one Arrow stream. Each row is one sequence of ``length`` places:

* ``ids``: the token ids, a fixed-size list of the smallest unsigned type that holds the vocabulary;
* ``filled``: whether a place holds a token (only a file's last sequence has empty places);
* ``ends``: whether a place holds a document's last token;
* ``doc_ids``: the documents that end in this sequence, in order.

Documents follow each other without gaps and never span two files. Since every
sequence takes the same number of bytes, a reader that maps a file into memory
gets any sequence and its masks as slices, without copying or decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wonlens.llm.batches import text_slices
from wonlens.llm.storage import stored
from wonlens.llm.tokens import little_endian, text_encoder

SEQUENCES_PER_BATCH = 1024


def file_schema(length: int, id_type: pa.DataType, metadata: dict[str, str] | None = None) -> pa.Schema:
    return pa.schema(
        [
            ("ids", pa.list_(id_type, length)),
            ("filled", pa.list_(pa.bool_(), length)),
            ("ends", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())),
        ],
        metadata,
    )


def to_stream(documents: list[tuple[int | None, np.ndarray]], length: int, metadata: dict[str, str]) -> bytes:
    """One file's bytes. ``documents``: (doc_id, ids) with at least one id each."""
    sizes = np.array([len(ids) for _, ids in documents])
    last = np.cumsum(sizes) - 1
    rows = -(-int(sizes.sum()) // length)
    ids = np.zeros(rows * length, documents[0][1].dtype)
    np.concatenate([x for _, x in documents], out=ids[: sizes.sum()])
    ends = np.zeros(len(ids), bool)
    ends[last] = True
    mask = np.ones(len(ids), bool)
    mask[last[-1] + 1 :] = False
    offsets = np.concatenate([[0], np.cumsum(np.bincount(last // length, minlength=rows))]).astype("int32")
    doc_ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array([doc_id for doc_id, _ in documents], pa.int64()))
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask, ends)]
    schema = file_schema(length, lists[0].type.value_type, metadata)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        table = pa.Table.from_arrays([*lists, doc_ids], schema=schema)
        for batch in table.to_batches(max_chunksize=SEQUENCES_PER_BATCH):
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_stream(content: pa.Buffer) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file: (doc_id, ids)."""
    rest = np.empty(0, "uint32")
    for batch in pa.ipc.open_stream(content):
        ids, ends = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("ids", "ends"))
        start = 0
        for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), np.flatnonzero(ends) + 1, strict=True):
            yield doc_id, np.concatenate([rest, ids[start:end]])
            rest, start = rest[:0], end
        rest = np.concatenate([rest, ids[start:]])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, length: int = 2048, tokens_per_file: int = 2**24) -> None:
    """Encode every text and write the ids, each document followed by ``end_id``, in ascending doc_id order.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    open. A null text counts as empty, so each document has at least its end
    id; null doc_ids come first. A file closes once it holds
    ``tokens_per_file`` ids. Spark commits the files, so a repeated task leaves
    no half-written or doubled one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        id_type = np.min_scalar_type(max(encoder.tokenizer.get_vocab_size(), end_id))
        part, number, held, tokens = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            return pa.record_batch([pa.array([to_stream(held, length, {"part": str(part), "number": str(number)})], pa.binary())], ["value"])

        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                ids = np.frombuffer(encoder(text) + little_endian([end_id]), "<u4").astype(id_type)
                held.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= tokens_per_file:
                    yield close()
                    number, held, tokens = number + 1, [], 0
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    streams = ordered.mapInArrow(encode, "value binary")
    # The text writer copies a string's bytes as they are, whatever they hold; the line end after them follows the stream's end mark.
    streams.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its file's ``part`` and ``number``, ``before`` (ids before it in the file), doc_id, and ``ids`` as little-endian unsigned 32-bit integers."""
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("before", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                content = value.as_buffer()
                place = pa.ipc.open_stream(content).schema.metadata
                part, number, before, rows, size = int(place[b"part"]), int(place[b"number"]), 0, [], 0
                for doc_id, ids in from_stream(content):
                    rows.append((part, number, before, doc_id, ids.astype("<u4").tobytes()))
                    before += len(ids)
                    size += len(ids)
                    if size > 2**20:
                        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(path)
    return files.select("content").mapInArrow(decode, "part int, number int, before long, doc_id long, ids binary")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole stream of ids: doc_id, start, n_tokens, ids_crc32, read back from the files."""
    read = read_token_files(spark, path)
    rows = stored(
        read.select("part", "number", "before", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")),
        "token_index",
    )
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("part", "number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return rows.join(files, ["part", "number"]).select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
