"""Samples of documents for training, bounded in rows and bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterstar.llm.tables import saved

SAMPLE_BYTES = 32_000_000


def within_bytes(sample: DataFrame, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """The rows (id, text, label) of a sample of few ids. If the texts exceed most_bytes together, those of the longest ids are left out."""
    rows = saved(sample.withColumn("bytes", F.octet_length("text")), "sample")
    sizes = rows.groupBy("id").agg(F.sum("bytes").alias("bytes"))
    kept = sizes.select("id", F.sum("bytes").over(Window.orderBy("bytes", "id")).alias("total")).where(F.col("total") <= most_bytes)
    return rows.drop("bytes").join(F.broadcast(kept.select("id")), "id")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None,
                    id_column: str = "doc_id", text_column: str = "text", most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """(id, text, label) of at most `rows` labelled documents with at most most_bytes of text, the same ones in every run.

    The rows with the smallest hash of their id are taken. Labels that are null, and labels without a document, are
    left out. The chosen ids are few by the parameter, so joining them never moves the documents.
    """
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    chosen = chosen.where(where) if where is not None else chosen
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return within_bytes(texts.join(F.broadcast(chosen), "id"), most_bytes)
