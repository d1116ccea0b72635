"""Fill-in-middle training texts: a document's middle moves to its end, so that a model learns to write what lies between.

Two cuts part a text into prefix, middle and suffix. They, and the form of the output, follow from a hash of the
document's id, so every run gives the same result. Forms are psm (prefix, suffix, middle), spm (suffix, prefix, middle)
and plain (the text as it is). A marker stands before each part. Texts that hold a marker themselves stay plain, so each
output leads back to its text.

All cuts count code points. One regular expression with counted quantifiers, made for each row, captures all three parts
in one match; its quantifiers are possessive, so the match never steps back.

A null text counts as empty, and an empty text stays plain. A null id counts as an empty id. Repeated rows give repeated
results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
_BLOCK = 64


def count_characters(text: Column) -> Column:
    """Code points of a text. They are matched in blocks, so that a long text doesn't become an array of single characters."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{_BLOCK}}}+"))
    return (blocks * (_BLOCK - 1) + F.regexp_count(text, F.lit(f"(?s).{{{_BLOCK}}}+|."))).cast("long")


def move_middles(documents: DataFrame, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT, seed: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n (code points), form, prefix_chars, middle_chars (null if plain) and output.

    plain_percent of the documents stay plain; of the others, spm_percent take the form spm.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("key", 1 + 8 * i, 8), 16, 10).cast("long")
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), key.alias("key"))
    counted = texts.select("*", count_characters(F.col("text")).alias("n"))
    cuts = [draw(i) % (F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("n") == 0) | F.regexp_like("text", F.lit(f"{PREFIX}|{SUFFIX}|{MIDDLE}")) | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    cut = counted.select("id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.abs(cuts[0] - cuts[1]).alias("between"))

    pattern = F.concat(F.lit(r"(?s)\A(.{"), F.col("first"), F.lit("}+)(.{"), F.col("between"), F.lit(r"}+)(.*+)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    moved = F.col("form") != "plain"
    return cut.select(F.col("id").alias(id_column), "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"), F.when(moved, F.col("between")).alias("middle_chars"),
                      F.when(moved, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_middles(spark: SparkSession, tables: str) -> DataFrame:
    """Move the middle of every document of a corpus; report the cuts and checksums of the outputs and of the texts restored from them."""
    moved = move_middles(spark.read.parquet(f"{tables}/documents.parquet"))
    restored = restore_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


#: The same report for DuckDB.
DOCUMENT_MIDDLES_SQL = """
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS key FROM documents
), draws AS (
  SELECT *, CAST('0x' || key[1:8] AS BIGINT) % (n + 1) AS c1, CAST('0x' || key[9:16] AS BIGINT) % (n + 1) AS c2,
    CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR CAST('0x' || key[17:24] AS BIGINT) % 100 >= 90 THEN 'plain'
         WHEN CAST('0x' || key[25:32] AS BIGINT) % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM texts
), parts AS (
  SELECT *, least(c1, c2) AS a, greatest(c1, c2) AS b,
    substring(text, 1, a) AS prefix, substring(text, a + 1, b - a) AS middle, substring(text, b + 1) AS suffix
  FROM draws
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
              ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
  sha256(text) AS restored_sha256
FROM parts
"""
