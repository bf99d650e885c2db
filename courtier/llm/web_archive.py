"""Web archives that store each payload once.

Captures are written as WARC files: the first page with a payload as a response
that carries it, every other as a revisit that names the response by its digest.
The exact header that each page had as a response of its own is kept in a table
beside the archives, so every original record can be put together again.
"""

from __future__ import annotations

import base64
import hashlib
import sys
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.session import new_run_dir
from courtier.sources.executor_code import ship_by_value

ship_by_value(sys.modules[__name__])

END = "\r\n\r\n"
#: Records per archive file.  One task reads a file, in pieces, so this bounds its time, not its memory.
RECORDS_PER_FILE = 20_000
RECORD = ("record_id string, page_id long, record_type string, payload_digest string, refers_to long, "
          "payload_bytes long, verified boolean, digest string, payload binary")


def record_id(page_id: Column, digest: Column) -> Column:
    """A URI for one payload of one page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), F.substring(digest, 1, 32), F.lit(">"))


def page_of(uri: str) -> int | None:
    """The page id in a record's URI."""
    number = uri.removeprefix("<urn:page:").split(":")[0]
    return int(number) if number else None


def header(kind: str, page_id: Column, url: Column, captured: Column, digest: Column, refers_to: Column, length: Column) -> Column:
    """The named fields of one WARC record, without the blank line behind them."""
    uri = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), record_id(page_id, digest), F.lit("\r\nWARC-Date: "), captured,
              F.lit("\r\nWARC-Target-URI: "), uri, F.lit("\r\nWARC-Payload-Digest: sha256:"), digest]
    if kind == "revisit":
        fields += [F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                         "\r\nWARC-Refers-To: "), record_id(refers_to, digest)]
    return F.concat(*fields, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), length.cast("string"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", captured: str | None = None) -> None:
    """Write ``folder``/warc (gzipped WARC files) and ``folder``/headers (each page's own response header).

    A null payload counts as empty.  Payloads of at least ``least_bytes`` bytes
    are stored once, under the smallest page id that has them.  Repeated rows give
    repeated records; one page id may have several payloads.  A page without an id
    keeps a response of its own.  Extra columns are left out.  ``captured`` names a
    column with the time of each capture in UTC; pages without one bear the time of archiving.
    """
    now = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    time = now if captured is None else F.coalesce(F.date_format(F.col(f"`{captured}`"), "yyyy-MM-dd'T'HH:mm:ss'Z'"), now)
    body = F.coalesce(F.col(f"`{payload}`"), F.lit(""))
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), time.alias("time"), body.alias("payload"),
                        F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("bytes"))
    index = rows.select("page_id", "url", "time", "digest", "bytes")
    own = F.col("page_id"), F.col("url"), F.col("time"), F.col("digest")
    index.select("page_id", "digest", header("response", *own, F.lit(None), F.col("bytes")).alias("header")).write.parquet(f"{folder}/headers")
    spark = pages.sparkSession
    heads = spark.read.parquet(f"{folder}/headers").select("page_id", "digest")
    firsts = heads.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    heads.join(firsts, "digest").filter("page_id > first_page").select(
        F.col("page_id").alias("again"), F.col("digest").alias("again_digest"), "first_page").distinct().write.parquet(f"{folder}/revisits")
    again = spark.read.parquet(f"{folder}/revisits")
    seen = F.col("first_page").isNotNull() & (F.col("bytes") >= least_bytes)
    record = F.when(seen, F.concat(header("revisit", *own, F.col("first_page"), F.lit(0)), F.lit(END))).otherwise(
        F.concat(header("response", *own, F.lit(None), F.col("bytes")), F.lit(END), F.col("payload")))
    (rows.join(again, (F.col("page_id") == F.col("again")) & (F.col("digest") == F.col("again_digest")), "left").select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(f"{folder}/warc"))


def records_of(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(named fields, block) of each WARC record; lengths come from the headers, never from the contents."""
    held, mark = bytearray(), END.encode()

    def fill(size: int) -> bool:
        while len(held) < size:
            if not (block := next(blocks, None)) and block is None:
                return False
            held.extend(block)
        return True

    while True:
        seek = 0
        while (end := held.find(mark, seek)) < 0:
            seek = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                if held:
                    raise ValueError("the archive ends within a record's header")
                return
        fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        if not fill(stop + 4) or held[stop:stop + 4] != mark:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end where its length says")
        yield fields, bytes(held[end + 4:stop])
        del held[:stop + 4]


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``folder``/warc.

    ``payload_digest`` is the SHA-1 of the block in upper-case base32, null for
    revisits; ``digest`` is the SHA-256 that the header names, and ``verified`` says
    whether a response's block still has it.  Without ``payloads`` the blocks are checked but not returned.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.binary()]
        # The text source cuts files at every END, also those within payloads; a file's pieces come in order.
        pieces = (piece.as_py() + END.encode() for batch in batches for piece in batch.column(0))
        rows, held = [], 0
        for fields, block in records_of(pieces):
            response = fields["WARC-Type"] == "response"
            rows.append((fields["WARC-Record-ID"], page_of(fields["WARC-Record-ID"]), fields["WARC-Type"],
                         base64.b32encode(hashlib.sha1(block).digest()).decode() if response else None,
                         page_of(fields.get("WARC-Refers-To", "")), len(block) if response else None,
                         fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(block).hexdigest() if response else None,
                         fields["WARC-Payload-Digest"].removeprefix("sha256:"), block if payloads and response else None))
            held += len(block) if payloads else 0
            if held > 1 << 24 or len(rows) >= 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(f"{folder}/warc")
    return files.select(F.col("value").cast("binary")).mapInArrow(parsed, RECORD)


def original_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record): every page's response record as it would stand without sharing, header, payload and end."""
    read = read_archive(spark, folder)
    payloads = read.filter("record_type = 'response'").select("digest", "payload").dropDuplicates(["digest"])
    heads = spark.read.parquet(f"{folder}/headers").distinct().withColumnsRenamed({"page_id": "own_page", "digest": "own_digest"})
    return (read.select("page_id", "digest").join(payloads, "digest")
            .join(heads, F.col("page_id").eqNullSafe(F.col("own_page")) & (F.col("digest") == F.col("own_digest")))
            .select("page_id", F.concat(F.encode(F.concat("header", F.lit(END)), "UTF-8"), F.col("payload"),
                                        F.lit(END).cast("binary")).alias("record")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record holds or refers to."""
    folder = new_run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    read = read_archive(spark, folder, payloads=False)
    read.drop("payload").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    stored = (index.filter("record_type = 'response'").groupBy("digest")
              .agg(F.min("payload_bytes").alias("payload_bytes"), F.min("payload_digest").alias("payload_digest"),
                   F.min("verified").alias("verified")))
    return (index.drop("payload_bytes", "payload_digest", "verified").join(stored, "digest", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified"))
