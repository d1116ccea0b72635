"""Best-fit packing of token pieces into sequences of a fixed length, with certified bin counts.

Pieces are dealt at random into groups, and each group is packed by best-fit decreasing. Lower bounds from dual feasible
functions tell how many sequences any packing needs, of each group and of all pieces. While the total is above its bound,
groups above theirs exchange the pieces of sequences with a gap: these are dealt anew into larger groups and packed again.
Groups at their bound join in the last exchange, in the largest groups, where their gaps can still fill each other. A
round's packing replaces the old one only if it has fewer sequences. No group and no task ever holds more than a fixed
number of pieces.

Full pieces take a sequence each. Pieces may repeat. Null or non-positive lengths, and lengths over the capacity, raise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.tables import saved
from rosterstar.llm.tokens import CACHED_PARTS, encode_pieces, read_vocabulary, vocabulary_path

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 10_000
MOST_GROUP_PIECES = 200_000


def sequences_needed(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For each limit up to half the capacity, a dual feasible function counts pieces within the limit of the capacity as
    whole sequences, pieces under the limit as nothing, and others by their share. Each sum bounds the packing.
    """
    number = np.bincount(lengths, counts, capacity + 1)
    tokens = np.concatenate(([0], np.cumsum(number * np.arange(capacity + 1))))
    total = np.concatenate(([0], np.cumsum(number)))
    limit = np.arange(capacity // 2 + 1)
    whole = total[-1] - total[capacity - limit + 1]
    shared = tokens[capacity - limit + 1] - tokens[limit]
    return int(np.max(whole + np.ceil(shared / capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the fullest bin that has room.

    Bins are kept by their gap. The set of gaps in use is one integer, so its lowest set bit from a length on is the
    best fit.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if left := gap - length:
            by_gap[left].append(chosen)
            gaps |= 1 << left
    return bins, offsets


def _pack_groups(pieces: DataFrame, group_pieces: int, capacity: int, number: int) -> DataFrame:
    """Pack (key, length) in random groups of about group_pieces; above tells groups with more sequences than their bound."""

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        above = bins.max() + 1 > sequences_needed(lengths, np.ones(len(lengths), np.int64), capacity)
        first = (number << 58) + (int(group["part"][0].as_py()) << 24)
        gap = capacity - np.bincount(bins, lengths)[bins].astype(np.int64)
        return pa.table({"key": group["key"], "length": group["length"], "sequence_id": pa.array(first + bins), "offset": pa.array(offsets), "gap": pa.array(gap), "above": pa.array(np.full(len(bins), above))})

    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.select("key", "length", F.pmod(F.xxhash64("key", F.lit(number)), F.lit(groups)).alias("part"))
    return dealt.groupBy("part").applyInArrow(pack, "key long, length long, sequence_id long, offset long, gap long, above boolean")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES, most_group_pieces: int = MOST_GROUP_PIECES) -> DataFrame:
    """(key, sequence_id, offset) for pieces of (key, length); keys are unique longs, and every piece is placed once."""
    counted = pieces.groupBy("length").count().limit(capacity + 2).collect()
    if any(r["length"] is None or not 0 < r["length"] <= capacity for r in counted):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    full = pieces.where(F.col("length") == capacity).select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = [(r["length"], r["count"]) for r in counted if r["length"] < capacity]
    if not short:
        return full
    needed = sequences_needed(*(np.array(x, np.int64) for x in zip(*short)), capacity)
    packed = saved(_pack_groups(pieces.where(F.col("length") < capacity), group_pieces, capacity, 1), "packing")
    total, number = packed.select("sequence_id").distinct().count(), 1
    while total > needed and group_pieces < most_group_pieces:
        group_pieces, number = min(4 * group_pieces, most_group_pieces), number + 1
        exchanged = F.col("gap") > 0
        if group_pieces < most_group_pieces:
            exchanged &= F.col("above")
        open_pieces = packed.where(exchanged)
        before = open_pieces.select("sequence_id").distinct().count()
        if not before:
            continue
        again = saved(_pack_groups(open_pieces, group_pieces, capacity, number), "packing")
        after = again.select("sequence_id").distinct().count()
        if after < before:
            packed, total = packed.where(~exchanged).unionByName(again), total - before + after
    return full.unionByName(packed.select("key", "sequence_id", "offset"))


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 0, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = False, cached_parts: int = CACHED_PARTS) -> DataFrame:
    """Tokenize documents and place every piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    with_ids adds each piece's ids. assemble_sequences() turns such rows into the sequences themselves.
    """
    pieces = encode_pieces(documents, vocabulary, end_id, capacity, id_column, text_column, cached_parts).withColumn("ids_crc32", F.crc32("ids"))
    pieces = saved((pieces if with_ids else pieces.drop("ids")).withColumn("__key", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.select(F.col("__key").alias("key"), "length"), capacity)
    placed = pieces.join(places, pieces["__key"] == places["key"]).drop("__key", "key")
    return placed.select(id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the pieces of each sequence joined in order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda text, part: F.concat(text, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack every document of a corpus into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_vocabulary(vocabulary_path("byte_bpe_50k.json")))
