"""WARC archives of crawled pages in which each payload is stored once.

Only digests are grouped: the record with the smallest id among equal payloads becomes the response, and the others become
revisit records that refer to it. Spark's text writer then writes the archives, gzip-compressed, so a lost executor leaves no
half-written archive. The reader follows the content lengths in the headers, so payloads may hold anything, and takes
archives by other tools too. resolve_revisits() joins revisit records to their responses.

Every page gives one record. A null payload counts as empty. Null URLs leave the target header out. Where the smallest id of
a payload is repeated, all its records are responses. A page without an id gives a record with an empty one, which is a
revisit if a page with an id has the same payload.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.tables import saved, sent_if_small
from rosterstar.session import observed, scratch_dir

ARCHIVE_BYTES = 1 << 28
_CRLF = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target string, payload_digest string, refers_to string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of bytes in base32, as WARC headers write it: 40 bits make 8 of the letters A-Z2-7."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_originals(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(digest, first) for payloads that occur more than once in (id, digest, bytes): first is the smallest id.

    Payloads of fewer than min_bytes are left out.
    """
    return headers.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per page: a response with its payload, or a revisit of an equal payload.

    Archives hold about archive_bytes at most before compression, going by the mean size of the pages.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(payload_column), F.lit("")).alias("text"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("text").cast("binary")), "bytes": F.octet_length("text")})
    sizes = Observation()
    headers = rows.select("id", "digest", "bytes").observe(sizes, F.avg("bytes").alias("mean"))
    originals = saved(find_originals(headers, min_bytes), "originals")
    records = rows.join(sent_if_small(originals), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    most_records = max(1, int(archive_bytes / ((observed(sizes).get("mean") or 0) + 1000)))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=UTF-8{_CRLF}Content-Length: "), F.col("bytes").cast("string"), F.lit(_CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("text")))
    name = lambda column: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(_CRLF))
    target = F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))).otherwise("")
    refers = F.when(revisit, F.concat(line("WARC-Refers-To", name("first")), line("WARC-Profile", F.lit(_PROFILE)))).otherwise("")
    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name("id")), line("WARC-Date", F.lit(date)),
        target, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), refers, line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_CRLF), block)
    records.select(record.alias("value")).write.option("lineSep", _CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", most_records).text(path)


def _records(archive: io.BufferedIOBase) -> Iterator[dict]:
    def headers() -> dict[str, str]:
        found = {}
        while line := archive.readline().rstrip(b"\r\n"):
            key, _, value = line.decode().partition(":")
            found[key.lower()] = value.strip()
        return found

    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = headers()
        block = archive.read(int(head["content-length"]))
        payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
        bare = lambda key: head[key].removeprefix("<urn:record:").removeprefix("<").removesuffix(">") or None if key in head else None
        yield {"record_id": bare("warc-record-id"), "record_type": head["warc-type"], "target": head.get("warc-target-uri"), "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "refers_to": bare("warc-refers-to"), "payload": None if head["warc-type"] == "revisit" else payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: record_id, record_type, target, payload_digest, refers_to, payload (null for revisits).

    Of HTTP messages the payload is the body, of other records the whole block. Records without a digest have null there.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in _records(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(read, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit record the payload columns (all that start with `payload`) of the response it refers to."""
    own = [c for c in records.columns if c.startswith("payload")]
    responses = records.where("record_type = 'response' and record_id is not null")
    originals = responses.select(F.col("record_id").alias("refers_to"), "payload_digest", *[F.col(c).alias(f"found_{c}") for c in own if c != "payload_digest"])
    originals = originals.dropDuplicates(["refers_to", "payload_digest"])
    revisits = records.where("record_type = 'revisit'").drop(*[c for c in own if c != "payload_digest"]).join(originals, ["refers_to", "payload_digest"], "left")
    return records.where("record_type != 'revisit'").unionByName(revisits.withColumnsRenamed({f"found_{c}": c for c in own}))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record with the size and digest of its full payload."""
    path = scratch_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = read_archives(spark, path)
    # Revisits hold no payload to measure; the digest in their header leads to the response that does.
    digest = F.coalesce(base32_sha1(F.col("payload")), "payload_digest")
    measured = records.select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), digest.alias("payload_digest"))
    found = resolve_revisits(measured)
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
