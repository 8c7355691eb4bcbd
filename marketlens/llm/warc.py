"""A web archive that stores every distinct payload once.

Two Parquet tables make up an archive: ``payloads`` holds each payload's bytes
under their SHA-256 digest, ``headers`` the exact header text of every WARC
record. A join on the digest puts the records together again. Digests are
recomputed from the stored bytes on reading, and a difference fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digested(pages: DataFrame) -> DataFrame:
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    return pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload")).withColumns({
        "digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per page under ``path``, which must not exist yet.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. The
    payload is the html in UTF-8, empty if null. Of pages with equal payloads
    of at least ``min_revisit_bytes``, the one with the smallest page_id
    becomes a response and the others revisits that refer to it; smaller
    payloads are always responses. A null url gives a record without target;
    line breaks in a url are percent-encoded. ``captured`` is the date that
    the records carry.
    """
    digested = _digested(pages)
    digested.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")
    records = digested.select("page_id", "url", "digest", "bytes")
    firsts = records.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("bytes"), F.lit(LINE * 2))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")), F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")), F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))))
    (records.join(firsts, "digest").withColumn("http", http)
     .select("digest", F.concat(fields, F.lit(LINE * 2), "http").alias("header")).write.parquet(f"{path}/headers"))


def _field(name: str, value: str):
    return F.regexp_extract("header", f"(?m)^{name}: {value}\r?$", 1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, put together from headers and payloads.

    Returns page_id, record_type, refers_to (a revisit's response, else null),
    payload_digest, payload_bytes and payload (of the full payload, for
    revisits too) and record (the WARC record's exact bytes; a revisit's end
    with its headers).
    """
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"))
    headers = spark.read.schema("digest string, header string").parquet(f"{path}/headers").select(
        "digest", "header", _field("WARC-Type", "(\\w+)").alias("record_type"),
        _field("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("bigint").alias("page_id"),
        F.expr("try_cast(regexp_extract(header, '(?m)^WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) as bigint)").alias("refers_to"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(stored, "digest").select(
        "page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload",
        F.concat(F.encode("header", "UTF-8"), body, F.lit((LINE * 2).encode())).alias("record"))
