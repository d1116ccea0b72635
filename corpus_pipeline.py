"""From a raw corpus to packed training sequences, in five stages.

Each stage takes (spark, docs, tables): the documents that the stage before kept, and the folder with the labels and
benchmark tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.decontamination import find_contamination
from rosterstar.llm.near_duplicates import near_duplicates
from rosterstar.llm.packing import pack_documents
from rosterstar.llm.quality import keep_good_documents, train_quality_model
from rosterstar.llm.secrets import hide_secrets
from rosterstar.llm.tables import saved, sent_if_small
from rosterstar.llm.tokens import read_vocabulary, vocabulary_path


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not among the dropped ones."""
    return docs.join(sent_if_small(saved(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the text statistics or the quality classifier."""
    return keep_good_documents(docs, train_quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return without(docs, found.where("n_hit > 0"))


def hide_found_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return hide_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048. Workers still hold memory of earlier stages, so they cache little."""
    return pack_documents(docs, read_vocabulary(vocabulary_path("byte_bpe_50k.json")), cached_parts=50_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
