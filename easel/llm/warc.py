"""Deduplicated web archives: one response for each distinct payload, revisits for the rest.

Only headers (id, payload digest and size) are shuffled to find repeats: a payload's response is
its record with the largest id, and each other record becomes a revisit that refers to it.
Archives are written by Spark's text writer: a record's end is the line separator. Files are
compressed as a whole and bounded by the bytes they hold. Reading follows each record's stated
length, so payloads may hold anything, and joins revisits to their responses again.

Ids should be unique. Where they repeat, each row still has one record of its own, and those that
share a payload's largest id are all responses. A record without an id is a response.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.session import cut_lineage

# Smaller payloads are stored in full each time: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1_000
# Payload that a file holds before compression, at the mean size of all payloads.
FILE_BYTES = 256_000_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD = "id long, url string, record_type string, refers_to long, digest string, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of each payload that a record with a larger id repeats.

    ``pages`` has ``id``, ``digest`` and ``bytes`` and is read twice, so it should be stored.
    Payloads under ``min_bytes`` are not compared.
    """
    headers = pages.select("id", "digest").filter(F.col("bytes") >= min_bytes)
    kept = headers.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first"))
    kept = cut_lineage(kept.filter("first < refers_to").drop("first"), "originals")
    return headers.join(kept, "digest").filter("id < refers_to").select("id", "digest", "refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    """One header line; nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (``id``, ``url``, ``payload`` text) as gzipped WARC files into the new folder ``path``.

    A NULL payload is empty, and a NULL url has no target header.
    """
    full = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    full = full.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    headers = cut_lineage(full.select("id", "digest", F.octet_length("payload").alias("bytes")), "headers")
    mean_bytes = headers.agg(F.avg("bytes")).first()[0] or 0
    rows = full.join(resolve_revisits(headers, min_bytes), ["id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    utc = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("id"))),
        _header("WARC-Date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", _urn(F.col("refers_to"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    writer = rows.select(record.alias("value")).write.mode("errorifexists").option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean_bytes + 500)))).text(path, lineSep="\r\n\r\n")


def _records(content: bytes) -> Iterator[tuple]:
    """(id, url, type, refers to, payload digest, payload) of each record in a gzipped archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            block = file.read(int(headers["content-length"]))
            number, refers = (
                int(h.strip("<>").rpartition(":")[2]) if (h := headers.get(name)) else None
                for name in ("warc-record-id", "warc-refers-to")
            )
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
            yield number, headers.get("warc-target-uri"), headers["warc-type"], refers, digest, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path`` as they stand: revisits have an empty payload."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in _records(content):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names, dtype=object).astype({"id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object).astype({"id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, _RECORD)


def describe_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of every record.

    Size and digest are of the full payload as read: a revisit takes them from the response it
    refers to, and has neither if the archives lack that response.
    """
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    rows = read_archives(spark, path).withColumns({"payload_bytes": size, "payload_digest": digest}).drop("url", "payload")
    rows = cut_lineage(rows, "archive")
    responses, revisits = (rows.filter(F.col("record_type") == kind) for kind in ("response", "revisit"))
    wanted = cut_lineage(revisits.select(F.col("refers_to").alias("id"), F.col("digest").alias("payload_digest")).distinct(), "archive")
    found = responses.select("id", "payload_digest", "payload_bytes").join(wanted, ["id", "payload_digest"]).distinct()
    found = cut_lineage(found.select(F.col("id").alias("refers_to"), F.col("payload_digest").alias("digest"), "payload_digest", "payload_bytes"), "archive")
    joined = revisits.drop("payload_bytes", "payload_digest").join(found, ["refers_to", "digest"], "left")
    return responses.unionByName(joined).select("id", "payload_bytes", "payload_digest", "record_type", "refers_to")
