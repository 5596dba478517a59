"""Web archives: write captures as WARC records, read the archives back and join the records of each capture."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import new_output_dir
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

END = "\r\n"
RECORDS_PER_FILE = 6000
REVISIT_BYTES = 1000
BATCH_BYTES = 1 << 22

RECORD = ("record_id string, concurrent_to string, refers_to string, record_type string, uri string, fields map<string, string>, "
          "payload binary, payload_bytes bigint, payload_digest string")


def _record(kind: str, record_id: Column, headers: dict[str, Column | str], block: Column) -> Column:
    """One WARC record; the writer adds the two line ends that close it."""
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}{END}WARC-Record-ID: "), record_id,
             F.date_format(F.current_timestamp(), f"'{END}WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z{END}'")]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(END)), F.lit(""))
              for name, value in headers.items()]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write each page as a request, a metadata record and a response or revisit into gzipped WARC files.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id is the response and
    the others are revisits that refer to it.  A NULL payload is an empty one, a NULL address leaves the target out.
    Ids name the records: rows that repeat an id are read back as one capture, rows without an id are left out.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.regexp_replace(url_col, r"[\x00-\x20]", "%20").alias("uri"), payload.alias("payload"))
    digests = materialize(rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")), "payload-digests")
    originals = materialize(digests.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "payload-originals")
    revisits = digests.join(originals, "digest").where("id <> original").select("id", "original").distinct()
    rows = rows.join(revisits, "id", "left").withColumn("digest", F.sha1("payload"))

    def named(key: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(key).cast("string"), F.lit(f":{kind}>"))

    main, target, digest = named("id", "response"), F.col("uri"), F.concat(F.lit("sha1:"), "digest")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"), "payload")
    response = _record("response", main, {"WARC-Target-URI": target, "WARC-Payload-Digest": digest,
                                          "Content-Type": "application/http;msgtype=response"}, http)
    revisit = _record("revisit", main, {
        "WARC-Target-URI": target, "WARC-Payload-Digest": digest, "WARC-Refers-To": named("original", "response"),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, F.lit(""))
    request = _record("request", named("id", "request"), {
        "WARC-Target-URI": target, "WARC-Concurrent-To": main, "Content-Type": "application/http;msgtype=request"},
        F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")))
    metadata = _record("metadata", named("id", "metadata"), {
        "WARC-Target-URI": target, "WARC-Concurrent-To": main, "Content-Type": "application/warc-fields"},
        F.concat(F.lit("capture: "), F.col("id").cast("string"), F.lit(f"{END}payload-bytes: "),
                 F.octet_length("payload").cast("string"), F.lit(END)))
    records = rows.select(F.explode(F.array(request, metadata, F.when(F.col("original").isNull(), response).otherwise(revisit))))
    records.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def archive_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an uncompressed WARC stream, one at a time."""
    while version := stream.readline():
        if not version.strip():
            continue
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block, kind = stream.read(int(head["content-length"])), head["warc-type"]
        payload, fields = None, {}
        if head.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        elif kind == "metadata":
            fields = dict(line.split(": ", 1) for line in block.decode().splitlines() if ": " in line)
        yield {"record_id": head["warc-record-id"], "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "record_type": kind, "uri": head.get("warc-target-uri"), "fields": [*fields.items()],
               "payload": payload, "payload_bytes": None if payload is None else len(payload),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None
               if payload is None else hashlib.sha1(payload).hexdigest()}


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = pa.string()
    schema = pa.schema([("record_id", text), ("concurrent_to", text), ("refers_to", text), ("record_type", text), ("uri", text),
                        ("fields", pa.map_(text, text)), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", text)])
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                for record in archive_records(io.BufferedReader(stream, 1 << 16)):
                    rows.append(record)
                    size += 500 + (record["payload_bytes"] or 0)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files in a folder; digests of payloads are computed anew."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_read_batches, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record`` (response or revisit), ``request`` and ``metadata``.

    Requests and metadata name the response they belong to as concurrent.  One shuffle on that id brings the
    records together; columns that nobody reads, such as payloads, stay out of it.  Missing records give
    NULL fields, and requests or metadata without their response a row whose ``record`` has no id.
    """
    main = F.col("record_type").isin("response", "revisit")
    parts = {"record": (main, ["record_id", "refers_to", "record_type", "uri", "payload", "payload_bytes", "payload_digest"]),
             "request": (F.col("record_type") == "request", ["record_id", "uri"]),
             "metadata": (F.col("record_type") == "metadata", ["record_id", "fields"])}
    parts = {part: (which, [c for c in cols if c in records.columns]) for part, (which, cols) in parts.items()}
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        *[F.first(F.when(which, F.col(c)), ignorenulls=True).alias(f"{part}_{c}") for part, (which, cols) in parts.items() for c in cols])
    return joined.select("capture", *[F.struct(*[F.col(f"{part}_{c}").alias(c) for c in cols]).alias(part) for part, (_, cols) in parts.items()])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with the digest and kind of each capture."""
    path = new_output_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    found = captures(read_archives(spark, path).drop("payload"))
    fields = F.col("metadata.fields")
    return found.select(fields["capture"].cast("bigint").alias("page_id"), fields["payload-bytes"].cast("bigint").alias("payload_bytes"),
                        F.col("record.payload_digest"), F.col("record.record_type"),
                        F.regexp_extract("record.refers_to", r"capture:(-?\d+):", 1).cast("bigint").alias("refers_to"))
