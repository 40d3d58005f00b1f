"""WARC archives without repeated payloads.

Only the headers of records are shuffled by payload digest: of the records
with one digest the first keeps its payload, and the others become revisit
records that point to it. Archives are written by Spark's text writer, whose
line separator is the blank lines that end a WARC record, so they can lie in
any store that Spark reaches and a failed task leaves nothing behind. They are
compressed as whole files; readers that look up single records need them
unpacked or written with ``compression="none"``.

A record is a row (record_id, uri, payload, payload_digest, payload_bytes,
refers_to); ``payload`` is null in revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.joins import join_groups
from ..sources.warehouse import new_work_dir
from .text import column, read_table

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, payload binary, payload_digest string, "
    "payload_bytes long, refers_to string"
)
# Bounds the size of a file, which is read back in one piece.
RECORDS_PER_FILE = 5_000
_BASE32_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), _BASE32_HEX, _BASE32)


def page_records(pages: DataFrame, id_column: str = "page_id", uri_column: str = "url", html_column: str = "html") -> DataFrame:
    """A response record per page; a null html is an empty payload. Ids become record ids, a null one an empty record id."""
    payload = F.coalesce(column(html_column).cast("binary"), F.lit(b""))
    return pages.select(
        F.coalesce(column(id_column).cast("string"), F.lit("")).alias("record_id"),
        column(id_column).alias("place"),
        column(uri_column).alias("uri"),
        payload.alias("payload"),
        payload_digest(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("string").alias("refers_to"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with one payload per digest; the others refer to the record that has it.

    The response is the record of least ``place``, nulls last, that has a payload. A revisit
    whose response is not among the records keeps what it referred to. Copies
    of a record, alike in ``place`` and digest, are treated alike.
    """
    order = F.struct(F.col("place").isNull().alias("unknown"), "place", "record_id")
    headers = records.select("record_id", "place", "payload_digest", F.col("payload").isNotNull().alias("has_payload"))
    responses = headers.where("has_payload").groupBy("payload_digest").agg(
        F.min(order).alias("response")
    )
    revisits = (
        join_groups(headers, responses, "payload_digest")
        .where(order != F.col("response"))
        .select("record_id", "payload_digest", F.col("response.record_id").alias("response_id"))
        .distinct()
    )
    again = F.col("response_id").isNotNull()
    return (
        records.join(revisits, ["record_id", "payload_digest"], "left")
        .withColumn("payload", F.when(~again, F.col("payload")))
        .withColumn("refers_to", F.coalesce("response_id", "refers_to"))
        .drop("response_id")
    )


def write_archives(records: DataFrame, folder: str, date: Column | None = None, compression: str = "gzip") -> None:
    """Write every record with fresh headers: those with a payload as responses, the others as revisits.

    Line ends are taken out of URIs so that they cannot add headers.
    """
    end = F.lit("\r\n")
    written = F.current_timestamp() if date is None else F.coalesce(date, F.current_timestamp())
    when = F.date_format(F.to_utc_timestamp(written, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    revisit = F.col("payload").isNull()
    headers = F.concat_ws(
        "\r\n",
        F.lit(VERSION),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:record:"), "record_id", F.lit(">"))),
        header("WARC-Date", when),
        header("WARC-Target-URI", F.translate("uri", "\r\n", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, header("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:record:"), "refers_to", F.lit(">")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        header("Content-Length", (F.octet_length(http) + F.octet_length(payload)).cast("string")),
    )
    record = F.concat(headers, end, end, http, payload.cast("string"))
    (
        records.select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", compression)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, rows as in ``RECORD_SCHEMA``. Responses are measured and hashed anew."""

    def fields() -> dict[str, str]:
        found = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.lower()] = value.strip()
        return found

    def urn(value: str | None) -> str | None:
        return (value or "").removeprefix("<urn:record:").removesuffix(">") or None

    while line := stream.readline():
        if not line.strip():
            continue
        head = fields()
        block = stream.read(int(head["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        size = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        if head["warc-type"] == "revisit":
            payload = None
        else:
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        yield (
            urn(head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"), payload, digest, size,
            urn(head.get("warc-refers-to")),
        )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives of a folder; without ``payloads`` that column is null throughout."""
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                packed = io.BytesIO(content)
                stream = io.BufferedReader(gzip.GzipFile(fileobj=packed)) if content[:2] == b"\x1f\x8b" else packed
                rows, held = [], 0
                for row in parse_archive(stream):
                    rows.append(row if payloads else (*row[:3], None, *row[4:]))
                    held += len(row[3] or b"") if payloads else 0
                    if len(rows) >= 10_000 or held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names).astype(object)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(records, RECORD_SCHEMA)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives of ``source`` into the new folder ``target`` with one payload per digest.

    Among records with equal payloads the first record id in text order keeps it.
    """
    records = read_archives(spark, source).withColumn("place", F.col("record_id"))
    write_archives(resolve_revisits(records), target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table without repeated payloads, and list what the archives hold."""
    archives = new_work_dir(spark, "archives")
    pages = read_table(spark, folder, "pages")
    write_archives(resolve_revisits(page_records(pages)), archives)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archives, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
