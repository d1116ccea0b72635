"""Phrases whose words occur together far more often than chance would have it, mined from all texts of a language.

A phrase is two or more words in a row within a piece of text between punctuation marks. All its occurrences count,
overlapping ones included. Steps:

1. Count all words. Only words that occur often enough can be part of a phrase that does.
2. Each shard of text becomes an index of word ids: the Burrows-Wheeler transforms of the text read forwards and backwards.
   An interval of the one and an interval of the other stand for all places of a phrase, and both are extended together by
   a word to the left or to the right. So phrases are listed with their counts, as long as they may get, without a table
   of all word sequences.
3. The first pass lists pairs of words. Their counts are summed over all shards, and a bitmap of fixed size holds the
   frequent ones. The second pass breaks the text where a pair is not among them, lists longer phrases too, and sums them.
4. Phrases are scored against their parts, and dropped where a longer one accounts for their occurrences.

A null text counts as empty, a null language as `und`. Repeated rows count each for itself. Words are lower-cased in A-Z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterstar.llm.decontamination import BITMAP_BITS, gram_bitmap
from rosterstar.llm.tables import saved, sent_if_small
from rosterstar.llm.words import Block, WordRule, mix, text_blocks

PIECE_ENDS = b".,;:!?\n\v\f\r"
PIECE_WORDS = WordRule(separators=(0x20, 0x09, *PIECE_ENDS), lower_case=True)
MIN_COUNT = 100
LONGEST = 5
MOST = 2000
ABSORBED_PERCENT = 100
SHARD_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RANKED_APART = 64


@dataclass
class Spans:
    """Phrases of one length: where their places begin in the order of what follows and of what precedes, and how many they are."""

    forwards: np.ndarray
    backwards: np.ndarray
    counts: np.ndarray


class PhraseIndex:
    """Index of word ids (from 1; 0 separates pieces, and stands first and last) for phrases of up to `longest` words."""

    def __init__(self, ids: np.ndarray, longest: int) -> None:
        self.size, self.words = len(ids), int(ids.max(initial=0)) + 1
        self.places = np.lexsort([np.roll(ids, -k) for k in range(longest - 1, -1, -1)])
        ends = np.lexsort([np.roll(ids, k) for k in range(longest - 1, -1, -1)])
        self.before, self.after = np.roll(ids, 1)[self.places], np.roll(ids, -1)[ends]
        self.ranks_before, self.ranks_after = (np.sort(words * self.size + np.arange(self.size)) for words in (self.before, self.after))
        counts = np.bincount(ids, minlength=self.words)
        starts = np.cumsum(counts) - counts
        self.single = Spans(starts[1:], starts[1:], counts[1:])

    def _extended(self, own: np.ndarray, other: np.ndarray, counts: np.ndarray, neighbours: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend every phrase by each of its neighbours: the new places in both orders, and the counts."""
        offsets = np.cumsum(counts) - counts
        place = np.arange(counts.sum()) + np.repeat(own - offsets, counts)
        found, sizes = np.unique(np.repeat(np.arange(len(own)), counts) * self.words + neighbours[place], return_counts=True)
        phrase, word = np.divmod(found, self.words)
        smaller = np.cumsum(sizes) - sizes - offsets[phrase]
        inside = word > 0
        phrase, word = phrase[inside], word[inside]
        return np.searchsorted(ranks, word * self.size + own[phrase]), other[phrase] + smaller[inside], sizes[inside]

    def to_the_left(self, spans: Spans) -> Spans:
        forwards, backwards, counts = self._extended(spans.forwards, spans.backwards, spans.counts, self.before, self.ranks_before)
        return Spans(forwards, backwards, counts)

    def to_the_right(self, spans: Spans) -> Spans:
        backwards, forwards, counts = self._extended(spans.backwards, spans.forwards, spans.counts, self.after, self.ranks_after)
        return Spans(forwards, backwards, counts)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first place, count) of all phrases of 2 words and more; they grow at either end in turn."""
        spans = self.single
        for length in range(2, longest + 1):
            spans = self.to_the_right(spans) if length % 2 == 0 else self.to_the_left(spans)
            yield length, self.places[spans.forwards], spans.counts


@lru_cache(maxsize=10_000)
def _language_key(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _word_keys(block: Block, languages: pa.Array) -> np.ndarray:
    """A 64-bit key for each word and its language."""
    rows = np.array([_language_key(x) for x in languages.slice(block.first_row, block.rows).to_pylist()], np.uint64)
    return mix(block.hashes ^ np.repeat(rows, block.counts))


def _word_texts(block: Block, words: np.ndarray) -> pa.Array:
    """The chosen words as strings, lower-cased in A-Z."""
    starts, sizes = block.starts[words], block.ends[words] - block.starts[words]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    data = block.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    data = data + 32 * ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8)
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data))


def _followed(block: Block) -> np.ndarray:
    """Whether the next word stands in the same piece of the same text."""
    ends = np.zeros(256, bool)
    ends[list(PIECE_ENDS)] = True
    piece = np.concatenate(([0], np.cumsum(ends[block.data])))[block.starts]
    followed = np.zeros(len(piece), bool)
    followed[:-1] = piece[1:] == piece[:-1]
    last = block.bounds[1:][block.counts > 0] - 1
    followed[last] = False
    return followed


def _pair_keys(keys: np.ndarray) -> np.ndarray:
    """A key for each word with the next one."""
    return mix(keys * _BASE + np.roll(keys, -1))


def _flagged(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - BITMAP_BITS)
    return (flags[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _joined_ids(keys: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the words that are joined to a neighbour, 0 wherever two are not; the word at each place; and a word for each id."""
    inside = joined.copy()
    inside[1:] |= joined[:-1]
    words = np.flatnonzero(inside)
    last = ~joined[words]
    place = 1 + np.arange(len(words)) + np.cumsum(last) - last
    distinct, first, ids = np.unique(keys[words], return_index=True, return_inverse=True)
    text, at = np.zeros(len(words) + last.sum() + 1, np.int64), np.zeros(len(words) + last.sum() + 1, np.int64)
    text[place], at[place] = ids + 1, words
    return text, at, words[first]


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, key, count) over all texts, added up in each shard first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], PIECE_WORDS, SHARD_BYTES):
                keys, first, counts = np.unique(_word_keys(block, batch["lang"]), return_index=True, return_counts=True)
                languages = batch["lang"].take(pa.array(block.first_row + np.searchsorted(block.bounds, first, "right") - 1))
                yield pa.RecordBatch.from_arrays([languages, _word_texts(block, first), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "word", "key", "count"])

    found = texts.mapInArrow(count, "lang string, word string, key long, count long")
    return found.groupBy("lang", "word", "key").agg(F.sum("count").alias("count"))


def count_pairs(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """(gram, count) of the pairs of flagged words."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], PIECE_WORDS, SHARD_BYTES):
                keys = _word_keys(block, batch["lang"])
                often = _flagged(keys, shared.value)
                ids, at, _ = _joined_ids(keys, _followed(block) & often & np.roll(often, -1))
                pairs = _pair_keys(keys)
                for _, places, counts in PhraseIndex(ids, 2).phrases(2):
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[at[places]].view(np.int64)), pa.array(counts)], ["gram", "count"])

    return texts.mapInArrow(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def count_phrases(texts: DataFrame, pairs: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, count) of the phrases in which every pair of neighbours is flagged."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], PIECE_WORDS, SHARD_BYTES):
                keys = _word_keys(block, batch["lang"])
                ids, at, examples = _joined_ids(keys, _followed(block) & _flagged(_pair_keys(keys), shared.value))
                names = _word_texts(block, examples)
                for length, places, counts in PhraseIndex(ids, longest).phrases(longest):
                    words = [names.take(pa.array(ids[places + k] - 1)) for k in range(length)]
                    languages = batch["lang"].take(pa.array(block.first_row + np.searchsorted(block.bounds, at[places], "right") - 1))
                    yield pa.RecordBatch.from_arrays([languages, pc.binary_join_element_wise(*words, " "), pa.array(counts)], ["lang", "phrase", "count"])

    return texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def score_cuts(phrases: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): how many thousandths of the expected count a phrase has, by its lowest-scoring cut.

    Of cuts with equal scores the first counts. Scores are rounded down; decimals keep the products exact.
    """
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    found = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    found = found.join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]).join(totals, "lang")
    exact = lambda column: f"cast({column} as decimal(19,0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    return found.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def drop_absorbed(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """Without phrases that lie inside a longer one with at least `percent` of their count.

    A longer phrase is never more frequent than a part of it, so phrases one word longer, on either side, tell enough.
    """
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    inner = F.explode(F.array(F.array_join(F.slice(words, 1, size - 1), " "), F.array_join(F.slice(words, 2, size - 1), " ")))
    longer = phrases.where(size > 2).select("lang", inner.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    return scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))).drop("longer")


def first_of_each(scored: DataFrame, most: int) -> DataFrame:
    """The first `most` phrases of each language with their rank; each language is ranked in parts first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_APART))
    few = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)


def find_collocations(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, most: int = MOST, absorbed_percent: int = ABSORBED_PERCENT,
                      text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The first `most` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and its two parts, n all words of the language, and score is floor(1000 * a * n / (l * r)).
    Phrases have 2 to `longest` words and occur at least min_count times.
    """
    texts = documents.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(F.col(language_column), F.lit("und")).alias("lang"))
    words = saved(count_words(texts), "phrase-words")
    totals = sent_if_small(saved(words.groupBy("lang").agg(F.sum("count").alias("n")), "phrase-totals"))
    often = words.where(F.col("count") >= min_count)
    pairs = saved(count_pairs(texts, gram_bitmap(often.select(F.col("key").alias("gram")))).where(F.col("count") >= min_count), "phrase-pairs")
    phrases = saved(count_phrases(texts, gram_bitmap(pairs), longest).where(F.col("count") >= min_count), "phrases")
    known = sent_if_small(saved(often.select("lang", F.col("word").alias("phrase"), "count").unionByName(phrases), "phrase-parts"))
    kept = drop_absorbed(score_cuts(phrases, known, totals), phrases, absorbed_percent)
    return first_of_each(kept, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Mine the phrases of every language of a corpus."""
    return find_collocations(spark.read.parquet(f"{tables}/documents.parquet"))
