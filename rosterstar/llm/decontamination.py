"""Benchmark decontamination: find the documents that repeat passages of benchmark items word for word.

Items are cut into windows of WINDOW words; a shorter item is one window. Two texts share a window only if they share
each of its shingles, so the join needs just one shingle of each window. The rarest in the documents is taken, which
keeps the candidates few even where a passage is common. Steps:

1. Count the items' shingles in all documents. A bitmap of fixed size says which shingles to count.
2. Keep each window's rarest shingle; a window with a shingle that no document has cannot occur.
3. In each document, find these shingles and keep the words around them. Join them with the windows on the shingle, drop
   those where the window would start before or end after the document, and compare all words.

A null or empty text has no words and is never hit; an item without words is ignored. Repeated documents are judged each
for itself, repeated items all count. Words are lower-cased in A-Z and hold letters, digits and characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.tables import saved
from rosterstar.llm.words import ALPHANUMERIC_LOWER, Block, text_blocks

WINDOW = 10
SHINGLE = 3
BITMAP_BITS = 24
_BITMAP_ROW = 32_768  # bits in a value of bitmap_construct_agg


def item_windows(items: DataFrame, window: int, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """(item, words, grams) for each distinct window of each item; a window shorter than a shingle is its own shingle."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], ALPHANUMERIC_LOWER):
                rows, words, grams = [], [], []
                by_size = {n: dict(zip(*(x.tolist() for x in (first, hashes.view(np.int64))))) for n in range(1, shingle + 1) for first, hashes in [block.grams(n)]}
                signed = block.hashes.view(np.int64).tolist()
                for row, (start, stop) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
                    length = min(window, stop - start)
                    size = min(shingle, length)
                    for first in range(start, stop - length + 1) if length else ():
                        rows.append(block.first_row + row)
                        words.append(signed[first:first + length])
                        grams.append([by_size[size][k] for k in range(first, first + length - size + 1)])
                yield pa.RecordBatch.from_pydict({"item": batch["id"].take(pa.array(rows, pa.int64())), "words": pa.array(words, pa.list_(pa.int64())), "grams": pa.array(grams, pa.list_(pa.int64()))})

    texts = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(cut, f"item {texts.schema['id'].dataType.simpleString()}, words array<long>, grams array<long>").distinct()


def gram_bitmap(grams: DataFrame) -> np.ndarray:
    """Flags of the first bits of hashes (gram): 2 MB at most, whatever the number of rows."""
    bits = F.shiftrightunsigned("gram", 64 - BITMAP_BITS)
    rows = grams.select(bits.alias("bit")).groupBy(F.expr(f"bit div {_BITMAP_ROW}").alias("part")).agg(F.bitmap_construct_agg(F.col("bit") % _BITMAP_ROW).alias("bits")).collect()
    flags = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in rows:
        start = row["part"] * _BITMAP_ROW // 8
        flags[start:start + _BITMAP_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return flags


def _flagged(block: Block, size: int, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the block's shingles whose first bits are flagged."""
    first, hashes = block.grams(size)
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    found = np.flatnonzero((flags[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
    return first[found], hashes[found]


def count_grams(texts: DataFrame, flags: np.ndarray, sizes: list[int]) -> DataFrame:
    """(gram, count) over all texts for the flagged shingles, added up in each task first."""
    shared = texts.sparkSession.sparkContext.broadcast(flags)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_flagged(block, size, shared.value)[1] for block in text_blocks(batch["text"], ALPHANUMERIC_LOWER) for size in sizes]
            grams, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            yield pa.RecordBatch.from_pydict({"gram": pa.array(grams.view(np.int64)), "count": pa.array(counts, pa.int64())})

    return texts.select("text").mapInArrow(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def find_grams(texts: DataFrame, flags: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """(id, n_words, found): for each flagged shingle its hash, its place and the words around it, from word `first` on."""
    shared = texts.sparkSession.sparkContext.broadcast(flags)
    kind = pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("around", pa.list_(pa.int64()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], ALPHANUMERIC_LOWER):
                found: list[list[dict]] = [[] for _ in range(block.rows)]
                signed = block.hashes.view(np.int64)
                for size in sizes:
                    places, hashes = _flagged(block, size, shared.value)
                    rows = np.searchsorted(block.bounds, places, "right") - 1
                    for row, place, gram in zip(rows.tolist(), places.tolist(), hashes.view(np.int64).tolist()):
                        start, stop = int(block.bounds[row]), int(block.bounds[row + 1])
                        first = max(start, place - window + 1)
                        found[row].append({"gram": gram, "at": place - start, "first": first - start, "around": signed[first:min(stop, place + window)].tolist()})
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(block.first_row, block.rows), "n_words": pa.array(block.counts, pa.int64()), "found": pa.array(found, kind)})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, found array<struct<gram:long,at:long,first:long,around:array<long>>>"
    return texts.mapInArrow(find, schema)


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id") -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside any occurring window) and items (sorted ids of items found)."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    windows = saved(item_windows(items, window, shingle, item_column, text_column), "windows")
    sizes = [r["size"] for r in windows.select(F.least(F.size("words"), F.lit(shingle)).alias("size")).distinct().collect()]
    distinct = windows.select("words", "grams").distinct()
    grams = distinct.select("words", F.posexplode("grams").alias("offset", "gram"))

    counts = count_grams(texts, gram_bitmap(grams), sizes)
    rated = grams.join(counts, "gram", "left").groupBy("words").agg(F.min_by(F.struct("gram", "offset"), F.struct(F.coalesce("count", F.lit(0)), "gram", "offset")).alias("rarest"), F.count("count").alias("present"), F.count("*").alias("all"))
    keys = saved(rated.where(F.col("present") == F.col("all")).select("rarest.gram", "rarest.offset", "words"), "window-keys")

    places = saved(find_grams(texts, gram_bitmap(keys), sizes, window).withColumn("key", F.monotonically_increasing_id()), "places")
    start = F.col("at") - F.col("offset")
    fits = (start >= F.col("first")) & (start - F.col("first") + F.size("words") <= F.size("around"))
    equal = F.when(fits, F.slice("around", (start - F.col("first") + 1).cast("int"), F.size("words")) == F.col("words"))
    found = places.select("key", F.inline("found")).join(keys, "gram").where(equal).select("key", "words", start.alias("start"))
    found = saved(found.distinct(), "hits")

    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.size("words")).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("end")),
                          lambda done, span: F.struct((done["sum"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("sum"), F.greatest(done["end"], span["end"]).alias("end")))
    hit = found.groupBy("key").agg(covered["sum"].alias("n_hit"))
    named = found.select("key", "words").distinct().join(windows.select("words", "item"), "words").groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast(named.schema["items"].dataType)
    joined = places.select("key", "id", "n_words").join(hit, "key", "left").join(named, "key", "left")
    return joined.select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Hold every document against the benchmark table."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
