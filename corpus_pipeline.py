"""Turns a table of raw documents into packed training windows.

Four stages, each written to Parquet and read again by the next: documents of
unknown language go, one document of each group of near duplicates stays,
secrets are masked, and what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import languages as language_model
from marketlens.llm import near_duplicates, packing, secrets
from marketlens.llm.spans import free_names
from marketlens.session import scratch_path

# A language that the model holds for less likely than this is unknown.
MIN_LANGUAGE_SCORE = 0.5
# Documents that share so much of their shingles are near duplicates.
MIN_SIMILARITY = 0.8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises, with that language where ``lang`` was null.

    If no document tells its language, none can be learned; then all documents
    with a letter stay.
    """
    model = language_model.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, score = free_names(docs, "found", "score")
    judged = language_model.predict(docs, model, found, score)
    known = judged.where((F.col(found) != language_model.UNKNOWN) & (F.col(score) >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs, similarity=MIN_SIMILARITY).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every secret."""
    return secrets.mask(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents and their places in training windows."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the packed pieces.

    All stages but the last keep the columns of ``documents``, whatever their
    names. An empty table gives no pieces.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
