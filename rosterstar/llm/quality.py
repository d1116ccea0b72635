"""Quality rules: text statistics, and a classifier of hashed word and character n-grams.

The classifier is a logistic regression trained on labelled rows. Its features are relative frequencies of hashed
words, word pairs and runs of four characters, so scores don't depend on a text's length. Scores become probabilities by a
calibration on labelled rows that training has not seen. All texts are then scored in Arrow batches on the executors,
and a text is kept when its probability of good quality reaches a fixed threshold.

Null and empty texts have no words, fail the base rules and are not kept. Repeated rows are scored alike, each for
itself. Without labelled rows of both classes the classifier keeps everything the base rules keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.linear import SparseRows, fit_logistic, fit_platt, sigmoid
from rosterstar.llm.samples import SAMPLE_BYTES, labelled_sample
from rosterstar.llm.words import SPACED, Block, repeated_in_row, text_blocks

BUCKET_BITS = 16
TRAINING_ROWS = 3000
MIN_GOOD_PROBABILITY = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_FAMILIES = 3
_SCALE = 30.0


def _bucket_families(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and runs of four characters: the hashed bucket of each occurrence, and each row's bounds."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield (block.hashes >> shift).astype(np.int64), block.bounds
    first, pairs = block.grams(2)
    yield (pairs >> shift).astype(np.int64) + (1 << BUCKET_BITS), np.searchsorted(first, block.bounds)
    characters = np.append(np.flatnonzero(block.characters()), len(block.data))
    bounds = np.searchsorted(characters, block.offsets)
    first = np.flatnonzero(np.arange(len(characters) - 1) + 4 <= np.repeat(bounds[1:], np.diff(bounds)))
    runs = block.span_hashes(characters[first], characters[first + 4])
    yield (runs >> shift).astype(np.int64) + (2 << BUCKET_BITS), np.searchsorted(first, bounds)


@dataclass(frozen=True)
class QualityModel:
    """Weights per hashed bucket, and the calibration of their sum."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def probabilities(self, block: Block) -> np.ndarray:
        score = np.full(block.rows, self.intercept)
        for buckets, bounds in _bucket_families(block):
            total = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
            score += _SCALE * (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return sigmoid(self.slope * score + self.shift)


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    families = list(_bucket_families(block))
    for row in range(block.rows):
        parts = []
        for buckets, bounds in families:
            values, counts = np.unique(buckets[bounds[row]:bounds[row + 1]], return_counts=True)
            parts.append((values, _SCALE * counts / max(counts.sum(), 1)))
        yield np.concatenate([v for v, _ in parts]), np.concatenate([c for _, c in parts])


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"], SPACED):
            labels = batch["label"].slice(block.first_row, block.rows)
            ids = batch["id"].slice(block.first_row, block.rows)
            pairs = [(f.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for f, v in _features(block)]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([f for f, _ in pairs], pa.binary()), pa.array([v for _, v in pairs], pa.binary())], ["id", "label", "features", "shares"])


def train_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, id_column: str = "doc_id",
                        text_column: str = "text", label_column: str = "quality", sample_bytes: int = SAMPLE_BYTES) -> QualityModel | None:
    """Fit on at most training_rows labelled documents with at most sample_bytes of text; every fifth of them calibrates.

    None without both classes.
    """
    sample = labelled_sample(documents, labels, label_column, training_rows, None, id_column, text_column, sample_bytes)
    schema = f"id {sample.schema['id'].dataType.simpleString()}, label double, features binary, shares binary"
    rows = sorted(sample.mapInArrow(_feature_batches, schema).collect(), key=lambda r: r["id"])
    targets = np.array([r["label"] for r in rows])
    held = np.arange(len(rows)) % 5 == 4
    if not len(rows) or len(set(targets[~held])) < 2 or not held.any():
        return None
    sparse = lambda chosen: SparseRows.of([(np.frombuffer(rows[i]["features"], np.int32), np.frombuffer(rows[i]["shares"], np.float32)) for i in np.flatnonzero(chosen)])
    training, calibrating = sparse(~held), sparse(held)
    del rows
    weights, intercept = fit_logistic(training, targets[~held], _FAMILIES << BUCKET_BITS)
    slope, shift = fit_platt(calibrating.dot(weights) + intercept, targets[held])
    return QualityModel(weights.astype(np.float32), intercept, slope, shift)


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """Counts per row: words, their code points, symbols, repeated lines, and words in repeated three-word windows."""
    characters = block.count_bytes(block.inside & block.characters())
    symbols = block.count_bytes(np.isin(block.data, np.frombuffer(SYMBOLS, np.uint8)))

    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts, len(block.data))[1:]
    ends = ends - (block.data[ends - 1] == 0x0A)
    has_word = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_rows = np.searchsorted(block.offsets, starts, "right") - 1
    _, again = repeated_in_row(line_rows, block.span_hashes(starts, ends))

    first, windows = block.grams(3)
    rows = block.row_of_word()
    twice, _ = repeated_in_row(rows[first], windows)
    covered = np.zeros(len(block.hashes), bool)
    for k in range(3):
        covered[first[twice] + k] = True
    count = lambda where: np.bincount(where, minlength=block.rows)
    return {"n_words": block.counts, "word_chars": characters, "n_symbols": symbols, "n_dup_lines": count(line_rows[again]), "n_repeat_words": count(rows[covered])}


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Whether texts have too few words, or too many of them in repeated windows."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def judge_quality(documents: DataFrame, model: QualityModel | None, min_good_probability: float = MIN_GOOD_PROBABILITY,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, statistics, base_failed, good_probability and kept.

    base_failed: under 50 words, or over half of the words lie in three-word windows that repeat. kept: the base rules
    pass and the calibrated probability of good quality is at least min_good_probability.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], SPACED):
                found = text_statistics(block)
                good = shared.value.probabilities(block) if shared.value else np.ones(block.rows)
                failed = base_failed(found)
                columns = {"id": batch["id"].slice(block.first_row, block.rows)} | {k: pa.array(v, pa.int64()) for k, v in found.items()}
                columns |= {"base_failed": pa.array(failed), "good_probability": pa.array(good, pa.float64()), "kept": pa.array(~failed & (good >= min_good_probability))}
                yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {STATISTICS}, base_failed boolean, good_probability double, kept boolean"
    return texts.mapInArrow(judge, schema).withColumnRenamed("id", id_column)


def keep_good_documents(documents: DataFrame, model: QualityModel | None, min_good_probability: float = MIN_GOOD_PROBABILITY, text_column: str = "text") -> DataFrame:
    """The documents that judge_quality() keeps, with all their columns; rows are filtered where they lie."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch[text_column], SPACED):
                found = text_statistics(block)
                good = shared.value.probabilities(block) if shared.value else np.ones(block.rows)
                yield batch.slice(block.first_row, block.rows).filter(pa.array(~base_failed(found) & (good >= min_good_probability)))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document of a corpus by a model trained on its labels table."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_quality(documents, train_quality_model(documents, spark.read.parquet(f"{tables}/labels.parquet")))
