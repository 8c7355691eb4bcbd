"""Corpus queries over a folder of tables.

Each function takes a session and the folder holding ``documents``,
``embeddings`` and ``pages`` as Parquet, runs one operator over the whole
table and returns one row per document, page, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import near_duplicates as near
from marketlens.llm import (grouped_packing, languages, neighbours, packing, pieces, pseudonyms, ranked_search, secrets,
                            token_store, warc)
from marketlens.session import scratch_path

# Stands in for a deployment's own key, which belongs in its secret store.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "demonstration key")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a training window of 2048 ids."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token range and checksum, as read back from a written token store."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record type, payload size and digest, as read back from a written web archive."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the secrets in every document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return secrets.scan(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, secrets.KINDS[:3]),
        F.sha2(secrets.as_text("pattern_spans"), 256).alias("base_sha256"), secrets.as_text("spans").alias("spans"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by linked pseudonyms of the same format."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that has seen four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = languages.fit(docs.where("not held_out"))
    return languages.predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, as count and checksum, and the digest of the text decoded from them."""
    coded = pieces.decode(pieces.encode(_table(spark, folder, "documents").select("doc_id", "text")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))


def whole_document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in one of few windows of at most 4096 ids."""
    return grouped_packing.pack_whole(_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best, to find test texts within a corpus."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
