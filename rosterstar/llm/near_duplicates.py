"""Near-duplicate documents by bottom-k sketches.

A document is the set of hashes of its distinct word shingles, and its sketch is the k smallest of them. Documents with
equal sets form a class with one representative, so copies cost nothing further. Representatives are linked when the
Jaccard similarity of their sets reaches a percentage:

1. Inverted lists of retained values name the candidates. Two similar documents retain at least SHARED equal values (but
   for one pair in a million), so of each sketch only the rarest values need a list, enough to leave fewer than SHARED out.
2. Each document is paired with the smallest document of each of its lists. The sketch of their union estimates the
   similarity, and exact sets confirm it. Most groups are linked through by this, with one pair for each member.
3. A list that still holds documents of several components is searched on. Short lists try their pairs across components.
   Documents of long lists go through a join on all their shingles, of which only the rarest few of each document can be
   the first that a similar pair shares; sizes and positions rule out nearly all pairs inside the join.

No list is cut short and no pair within a component is formed. Null texts and texts without words have an empty set and are
linked with nothing; with fewer words than a shingle has, the whole sequence is the only shingle. Repeated rows share a
class. Words are lower-cased in A-Z and separated by ASCII white space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.tables import saved, sent_if_small
from rosterstar.llm.words import SPACED_LOWER, Block, mix, text_blocks
from rosterstar.operators.linkage import components_of_links

SKETCH = 32
SHORT_LIST = 64
MISSED_SHARE = 1e-6


def least_shared(size: int, percent: int) -> int:
    """Retained values that two sketches share at the given similarity, but for a MISSED_SHARE of pairs."""
    share, missed = percent / 100, 0.0
    for k in range(size + 1):
        missed += math.comb(size, k) * share**k * (1 - share) ** (size - k)
        if missed > MISSED_SHARE:
            return max(k, 1)
    return size


def shingle_sets(block: Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes (63 bits) of a block's rows, row after row, and where each row's begin."""
    first, hashes = block.grams(shingle)
    rows = block.row_of_word()[first]
    for size in range(1, shingle):
        few = np.flatnonzero(block.counts == size)
        if len(few):
            starts, whole = block.grams(size)
            at = np.searchsorted(starts, block.bounds[few])
            hashes, rows = np.concatenate((hashes, mix(whole[at] + np.uint64(size)))), np.concatenate((rows, few))
    hashes = hashes >> np.uint64(1)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new].view(np.int64), np.searchsorted(rows[new], np.arange(block.rows + 1))


def sketch_documents(texts: DataFrame, shingle: int, size: int) -> DataFrame:
    """(id, n, set_a, set_b, sketch): the set's size, two hashes of the whole set, and its smallest values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], SPACED_LOWER):
                values, bounds = shingle_sets(block, shingle)
                total = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values.view(np.uint64) + np.uint64(salt))))) for salt in (1 << 63, 3 << 62)]
                kept = np.minimum(np.diff(bounds), size)
                offsets = np.concatenate(([0], np.cumsum(kept)))
                place = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], kept)
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(block.first_row, block.rows), "n": pa.array(np.diff(bounds), pa.int64()), **{k: pa.array((t[bounds[1:]] - t[bounds[:-1]]).view(np.int64)) for k, t in zip(("set_a", "set_b"), total)},
                                                  "sketch": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[place]))})

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n long, set_a long, set_b long, sketch array<long>")


def full_sets(texts: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(id, grams) for the wanted ids, from their whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], SPACED_LOWER):
                values, bounds = shingle_sets(block, shingle)
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(block.first_row, block.rows), "grams": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))})

    chosen = texts.join(sent_if_small(saved(wanted.select("id").distinct(), "wanted")), "id", "left_semi")
    return chosen.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, grams array<long>").dropDuplicates(["id"])


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of a and b values that share so many are similar enough."""
    return shared * (100 + percent) >= (a + b) * percent


def confirm_links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar; the sketch of the union drops most others before."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = F.when(F.size(union) < size, shared * 100 >= F.size(union) * percent).otherwise(shared >= least_shared(size, percent))
    candidates = saved(pairs.join(side("a"), "a").join(side("b"), "b").where(likely).select("a", "b"), "candidates")

    sets = saved(full_sets(texts, candidates.select(F.explode(F.array("a", "b")).alias("id")), shingle), "sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("grams").alias(f"grams_{name}"))
    exact = _similar(F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a"), F.size("grams_b"), percent)
    return candidates.join(side("a"), "a").join(side("b"), "b").where(exact).select("a", "b")


def rare_values(classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(value, id, n): for each class the rarest retained values, as many as a similar class can't avoid; none that is unique."""
    values = classes.select("id", "n", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().where("count > 1")
    retained = F.least("n", F.lit(size))
    # A set well below the sketch's size is retained whole, and so are all sets similar to it.
    needed = F.when(F.col("n") * 100 <= size * percent, F.ceil(F.col("n") * percent / 100)).otherwise(least_shared(size, percent))
    ordered = values.join(common, "value").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("values"))
    room = F.greatest(F.lit(0), retained - needed + 1 - (retained - F.size("values"))).cast("int")
    return ordered.select("id", "n", F.explode(F.slice("values", 1, room)).alias("v")).select("v.value", "id", "n")


def pairs_by_all_shingles(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) across components of (id, component) that may be similar, by an exact prefix join on full sets."""
    sets = full_sets(texts, members, shingle).join(members, "id")
    grams = saved(sets.select("id", "component", F.size("grams").cast("long").alias("n"), F.explode("grams").alias("gram")), "grams")
    counts = grams.groupBy("gram").count().where("count > 1")
    ordered = grams.join(counts, "gram").groupBy("id", "component", "n").agg(F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("grams"))
    # Unique shingles come first in the order, so those that follow start at their number.
    unique = F.col("n") - F.size("grams")
    room = F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - unique).cast("int")
    keys = saved(ordered.select("id", "component", "n", unique.alias("unique"), F.posexplode(F.slice("grams", 1, room)).alias("at", "g")).select("id", "component", "n", (F.col("n") - F.col("unique") - F.col("at")).alias("left"), "g.gram"), "prefixes")
    a, b = keys.alias("a"), keys.alias("b")
    possible = _similar(F.least("a.left", "b.left"), F.col("a.n"), F.col("b.n"), percent)
    joined = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & possible)
    return joined.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, size: int = SKETCH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id that links reach) and kept (whether it is that)."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = saved(sketch_documents(texts, shingle, size), "sketches")
    classes = saved(sketches.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "classes")

    lists = saved(rare_values(classes, size, percent), "lists")
    first = lists.groupBy("value").agg(F.min(F.struct("id", "n")).alias("first"))
    near = F.least("n", "first.n") * 100 >= F.greatest("n", "first.n") * percent
    pairs = lists.join(first, "value").where((F.col("id") != F.col("first.id")) & near).select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct()
    links = confirm_links(pairs, classes, texts, shingle, size, percent).checkpoint()

    components = components_of_links(links).checkpoint()
    marked = lists.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = marked.groupBy("value").agg(F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most")).where("members > 2 and least < most")
    rest = saved(marked.join(mixed.select("value", "members"), "value"), "mixed-lists")
    a, b = (rest.where(F.col("members") <= SHORT_LIST).alias(x) for x in "ab")
    near = F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent
    short = a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & near)
    long = rest.where(F.col("members") > SHORT_LIST).select("id", "component").distinct()
    more = short.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).unionByName(pairs_by_all_shingles(long, texts, shingle, percent)).distinct()
    links = links.unionByName(confirm_links(more, classes, texts, shingle, size, percent))

    found = classes.select("set_a", "set_b", "id").join(components_of_links(links).withColumnRenamed("node", "id"), "id", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    joined = sketches.select("id", "n", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose word pairs are at least 80 % the same."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle=2)
