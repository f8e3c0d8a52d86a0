"""A content-addressed web archive: WARC records whose payload bytes are stored once.

The archive is a folder with two tables. ``payloads`` holds each distinct
payload under its SHA-256. ``headers`` holds every record's exact WARC and HTTP
header bytes with the SHA-256 of its payload. A join of the two gives back the
original records byte by byte.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wonlens.llm.batches import text_slices
from wonlens.llm.storage import stored

#: Shorter payloads are always full responses: a revisit record would save next to nothing.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def _record_id(page_id: Column) -> Column:
    """A URN that depends on the page alone, so that a repeated task writes the same record."""
    h = F.sha1(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))).cast("binary"))
    groups = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _lines(*lines: tuple[str, Column]) -> Column:
    """Header lines ``name: value``; a line whose value is null is left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in lines])


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the archive at ``path``.

    Of records with equal payloads of at least 1000 bytes, the one with the
    largest page_id is the response and the others revisit it. A null html is an
    empty payload; a null url leaves its header line out; line ends within a url
    are written as %0D and %0A.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    keys = stored(
        pages.select("page_id", "url", F.octet_length(body).cast("long").alias("size"), F.sha1(body).alias("sha1"), F.unhex(F.sha2(body, 256)).alias("sha256")),
        "payload_keys",
    )
    firsts = stored(keys.groupBy("sha256").agg(F.max("page_id").alias("first_id"), F.count("*").alias("records")), "payload_firsts")

    no_id = F.lit(-(2**63))
    chosen = firsts.select(F.coalesce("first_id", no_id).alias("_id"), "sha256")
    bodies = pages.select(F.coalesce(F.col("page_id").cast("long"), no_id).alias("_id"), F.unhex(F.sha2(body, 256)).alias("sha256"), body.alias("payload"))
    # One row per digest unless a page_id repeats. Numbering by the join's keys moves the payloads no second time.
    once = F.row_number().over(Window.partitionBy("_id", "sha256").orderBy("sha256"))
    payloads = bodies.join(chosen, ["_id", "sha256"], "left_semi").withColumn("_nth", once).where("_nth = 1")
    payloads.select("sha256", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")

    repeated = firsts.where("records > 1").select("sha256", "first_id")
    rows = keys.join(repeated, "sha256", "left")
    revisits = (F.col("size") >= LEAST_REVISIT_BYTES) & (F.col("page_id") != F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))), F.lit(END))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = _lines(
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisits, _record_id(F.col("first_id")))),
        ("Page-ID", F.col("page_id").cast("string")),
        ("Refers-To-Page-ID", F.when(revisits, F.col("first_id").cast("string"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length("http") + F.when(revisits, 0).otherwise(F.col("size"))).cast("string")),
    )
    headers = rows.withColumn("http", http).select(
        F.concat(F.lit(f"WARC/1.1{END}"), warc, F.lit(END)).cast("binary").alias("warc_header"), F.col("http").cast("binary").alias("http_header"), "sha256"
    )
    headers.write.option("compression", "zstd").parquet(f"{path}/headers")


def _field(name: str) -> Column:
    found = F.regexp_extract(F.col("warc_header").cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, warc_header, http_header, payload) of every record.

    Revisits come with the payload that they refer to. A payload that does not
    match the digest it is stored under ends the read with an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.unhex(F.sha2("payload", 256)) == F.col("sha256"), F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
    records = spark.read.parquet(f"{path}/headers").join(payloads.select("sha256", intact.alias("payload")), "sha256")
    return records.select(
        _field("Page-ID").cast("long").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        _field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        "warc_header",
        "http_header",
        "payload",
    )


def warc_records(archive: DataFrame) -> DataFrame:
    """``record``: the complete bytes of each record as they stand in a WARC file, from the rows of ``read_archive``."""
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.select("page_id", F.concat("warc_header", "http_header", block, F.lit(b"\r\n\r\n")).alias("record"))


def write_warc_files(archive: DataFrame, path: str) -> None:
    """Write the records as WARC files, one per task, each record compressed by gzip on its own, as readers of such files expect."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            members = [gzip.compress(record, mtime=0) for record in batch.column(0).to_pylist()]
            # A member ends with its content's length, whose last byte is zero below 16 MB. The writer puts that byte after each row;
            # after a longer record it is padding, which gzip allows.
            yield pa.record_batch([pa.array([m.removesuffix(b"\0") for m in members], pa.binary())], ["member"])

    members = warc_records(archive).select("record").mapInArrow(compress, "member binary")
    # The text writer copies a string's bytes as they are, whatever they hold.
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)
