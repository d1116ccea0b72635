"""Toxicity scores by weak supervision.

1. Voters. A voter fires when a text holds a word of its lexicon, or a word that begins as one of its patterns says. Two
   voters are fixed lists of English insults. The others are mined from labelled rows: each is a small set of words (or of
   word beginnings) that together cover the toxic rows and hardly any others, so each works in every language of the
   labels.
2. Label model. Every document votes; only the counts of the vote patterns (at most 2**12) are gathered. A two-class
   generative model fitted to them estimates how often each voter fires on toxic and on clean texts, and how far voters
   repeat each other inside a class. Voters that repeat others count for less. The result is a probability per pattern.
3. Classifier. A sparse logistic regression learns those probabilities from words, word beginnings and votes on a
   bounded sample of documents, and then scores every whole text.

Null and empty texts get the score of a text without any signal. Repeated rows are scored alike. Words are lower-cased in
A-Z and hold letters, digits and characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.linear import SparseRows, fit_logistic, sigmoid
from rosterstar.llm.samples import SAMPLE_BYTES, labelled_sample, within_bytes
from rosterstar.llm.words import ALPHANUMERIC_LOWER, Block, mix, text_blocks

#: Common English insults, one word each.
INSULT_WORDS = (
    "idiot", "idiots", "moron", "morons", "imbecile", "stupid", "dumb", "loser", "losers", "scum", "trash", "garbage", "worthless",
    "pathetic", "disgusting", "clown", "clowns", "filth", "vermin", "bastard", "bastards", "bitch", "asshole", "jerk", "freak", "creep",
)
#: Beginnings that are insults whatever follows.
INSULT_BEGINNINGS = ("idiot", "moron", "imbecil", "fuck", "asshol", "bitch", "retard", "scumb", "dumbas")

BEGINNING_BYTES = (4, 5, 6, 7, 8, 9)
LABELLED_ROWS = 4000
CLASSIFIER_ROWS = 4000
MINED_VOTERS = 5
MIN_SUPPORT = 3
MIN_PRECISION = 0.9
THRESHOLD = 0.3


def text_terms(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of every word, then of every word beginning; a word and an equal beginning have different hashes."""
    rows = block.row_of_word()
    terms = [(rows, block.hashes)]
    for length in BEGINNING_BYTES:
        long = np.flatnonzero(block.ends - block.starts >= length)
        starts = block.starts[long]
        terms.append((rows[long], mix(block.span_hashes(starts, starts + length) + np.uint64(length))))
    return terms


def _terms_of(words: tuple[str, ...], beginnings: tuple[str, ...] = ()) -> np.ndarray:
    """Hashes of listed words and of the first bytes of listed beginnings."""
    found = []
    if words:
        found.append(next(text_blocks(pa.array([" ".join(words)]), ALPHANUMERIC_LOWER)).hashes)
    for text in beginnings:
        length = max(n for n in BEGINNING_BYTES if n <= len(text))
        block = next(text_blocks(pa.array([text[:length]]), ALPHANUMERIC_LOWER))
        found.append(text_terms(block)[1 + BEGINNING_BYTES.index(length)][1])
    return np.concatenate(found)


@dataclass
class TermValues:
    """Values of a few hashes; a bitmap of their first bits rules out nearly all others at once."""

    hashes: np.ndarray
    values: np.ndarray
    filter: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        order = np.argsort(self.hashes)
        self.hashes, self.values = self.hashes[order], self.values[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that have a value, and where the value is."""
        place = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[place]), max(len(self.hashes) - 1, 0))
        right = self.hashes[at] == hashes[place] if len(self.hashes) else np.zeros(len(place), bool)
        return place[right], at[right]


@dataclass
class Voters:
    """Which voters each term makes fire, as bits."""

    terms: TermValues
    count: int

    @classmethod
    def of(cls, lexicons: list[np.ndarray]) -> Voters:
        terms, place = np.unique(np.concatenate(lexicons), return_inverse=True)
        bits = np.zeros(len(terms), np.int64)
        np.bitwise_or.at(bits, place, np.repeat(1 << np.arange(len(lexicons)), [len(x) for x in lexicons]))
        return cls(TermValues(terms, bits), len(lexicons))

    def votes(self, block: Block) -> np.ndarray:
        found = np.zeros(block.rows, np.int64)
        for rows, hashes in text_terms(block):
            place, at = self.terms.find(hashes)
            np.bitwise_or.at(found, rows[place], self.terms.values[at])
        return found


def _collected_terms(texts: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Distinct word and beginning hashes of each row of a bounded sample (id, text, label), and the labels."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], ALPHANUMERIC_LOWER):
                (rows, words), *rest = text_terms(block)
                other_rows, others = np.concatenate([r for r, _ in rest]), np.concatenate([h for _, h in rest])
                order = np.argsort(other_rows, kind="stable")
                other_rows, others = other_rows[order], others[order]
                split = lambda r, h: pa.array([np.unique(h[a:b]).tobytes() for a, b in zip(*(np.searchsorted(r, np.arange(block.rows) + k) for k in (0, 1)))], pa.binary())
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(block.first_row, block.rows), "label": batch["label"].slice(block.first_row, block.rows), "words": split(rows, words), "beginnings": split(other_rows, others)})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, label double, words binary, beginnings binary"
    rows = sorted(texts.select("id", "text", "label").mapInArrow(extract, schema).collect(), key=lambda r: r["id"])
    return [(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["beginnings"], np.uint64)) for r in rows], np.array([r["label"] for r in rows])


def mine_lexicons(rows: list[np.ndarray], toxic: np.ndarray, lexicons: int = MINED_VOTERS) -> list[np.ndarray]:
    """Disjoint sets of terms, each chosen greedily to cover the toxic rows with terms that clean rows hardly use."""
    if not toxic.any():
        return []
    terms, place = np.unique(np.concatenate(rows), return_inverse=True)
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    bad = np.bincount(place, toxic[row_of], len(terms))
    usable = (bad >= MIN_SUPPORT) & (bad >= MIN_PRECISION * np.bincount(place, minlength=len(terms)))
    keep = usable[place] & toxic[row_of]
    place, row_of = place[keep], row_of[keep]
    found = []
    for _ in range(lexicons):
        open_rows, chosen = toxic.copy(), []
        while True:
            gain = np.bincount(place, open_rows[row_of] & usable[place], len(terms))
            best = int(np.argmax(gain))
            if gain[best] < MIN_SUPPORT:
                break
            chosen.append(best)
            usable[best] = False
            open_rows[row_of[place == best]] = False
        if not chosen:
            break
        found.append(terms[chosen])
    return found


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, voters: int, toxic_share: float, steps: int = 50) -> np.ndarray:
    """Probability of being toxic for each vote pattern, from how often the patterns occur.

    Expectation maximisation of two classes with a given share finds each voter's rates in the two classes. The last step
    also divides each vote by how much of it other voters repeat inside a class (the sum of positive correlations there).
    """
    votes = (patterns[:, None] >> np.arange(voters)) & 1
    weight = counts / counts.sum()
    posterior = np.where(votes.any(axis=1), 0.2 + 0.8 * votes.mean(axis=1), 1e-4)
    prior = np.log(toxic_share / (1 - toxic_share))
    discount = np.ones(voters)
    for step in range(steps + 1):
        rates, repeated = [], np.zeros(voters)
        for share in (posterior, 1 - posterior):
            mass = weight * share
            rate = np.clip((mass @ votes + 1e-4 * (weight @ votes) + 1e-7) / (mass.sum() + 1e-4), 1e-6, 1 - 1e-3)
            spread = votes - rate
            covariance = (spread * mass[:, None]).T @ spread / max(mass.sum(), 1e-12)
            deviation = np.sqrt(np.clip(np.diag(covariance), 1e-9, None))
            correlation = np.clip(covariance / np.outer(deviation, deviation), 0, 1)
            repeated = np.maximum(repeated, correlation.sum(axis=1) - np.diag(correlation))
            rates.append(rate)
        if step == steps:
            discount = 1 / (1 + repeated)
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        posterior = sigmoid(prior + (votes * fires + (1 - votes) * silent) @ discount)
    return posterior


@dataclass
class ToxicityModel:
    """A linear score over terms and votes."""

    voters: Voters
    weights: TermValues
    vote_weights: np.ndarray
    intercept: float

    def scores(self, block: Block) -> np.ndarray:
        votes = (self.voters.votes(block)[:, None] >> np.arange(self.voters.count)) & 1
        score = self.intercept + votes @ self.vote_weights
        for rows, hashes in text_terms(block):
            place, at = self.weights.find(hashes)
            pairs = np.unique(np.stack([rows[place], at]), axis=1)
            score += np.bincount(pairs[0], self.weights.values[pairs[1]], block.rows)
        return sigmoid(score)


def _per_text(documents: DataFrame, compute: Callable[[Block], np.ndarray], name: str, kind: str) -> DataFrame:
    """(id, value): compute runs over blocks of whole texts on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], ALPHANUMERIC_LOWER):
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(block.first_row, block.rows), name: pa.array(compute(block))})

    return documents.select("id", "text").mapInArrow(run, f"id {documents.schema['id'].dataType.simpleString()}, {name} {kind}")


def train_toxicity_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                         labelled_rows: int = LABELLED_ROWS, classifier_rows: int = CLASSIFIER_ROWS, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Mine voters from at most labelled_rows labels, let all documents vote, and train on at most classifier_rows of them.

    The texts of each of the two samples are at most sample_bytes long together.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    terms, labelled = _collected_terms(labelled_sample(documents, labels, label_column, labelled_rows, None, id_column, text_column, sample_bytes))
    toxic = labelled > 0.5
    lexicons = [_terms_of(INSULT_WORDS), _terms_of((), INSULT_BEGINNINGS)]
    lexicons += mine_lexicons([w for w, _ in terms], toxic) + mine_lexicons([b for _, b in terms], toxic)
    voters = Voters.of(lexicons)
    share = float(np.clip(toxic.mean(), 0.005, 0.5)) if len(toxic) else 0.05

    shared = documents.sparkSession.sparkContext.broadcast(voters)
    votes = _per_text(texts, lambda block: shared.value.votes(block), "votes", "long").checkpoint()
    patterns = sorted((r["votes"], r["count"]) for r in votes.groupBy("votes").count().collect())
    if not patterns:
        return ToxicityModel(voters, TermValues(np.zeros(0, np.uint64), np.zeros(0)), np.zeros(voters.count), float(np.log(share / (1 - share))))
    masks, counts = (np.array(x, np.int64) for x in zip(*patterns))
    probability = dict(zip(masks.tolist(), fit_label_model(masks, counts, voters.count, share).tolist()))

    # Half of the sample has votes, so rare toxic texts are well represented.
    half = [votes.where(condition).orderBy(F.xxhash64("id"), "id").limit(classifier_rows // 2) for condition in ("votes != 0", "votes = 0")]
    chosen = half[0].unionByName(half[1]).select("id", F.col("votes").cast("double").alias("label"))
    terms, voted = _collected_terms(within_bytes(texts.join(F.broadcast(chosen), "id"), sample_bytes))
    voted = voted.astype(np.int64)
    targets = np.array([probability[v] for v in voted.tolist()])
    vocabulary, place = np.unique(np.concatenate([np.concatenate(t) for t in terms]), return_inverse=True)
    common = np.bincount(place, minlength=len(vocabulary)) >= MIN_SUPPORT
    new_place = np.cumsum(common) - 1
    bounds = np.concatenate(([0], np.cumsum([len(w) + len(b) for w, b in terms])))
    rows = []
    for i, vote in enumerate(voted.tolist()):
        own = place[bounds[i]:bounds[i + 1]]
        own = new_place[own[common[own]]] + voters.count
        own = np.concatenate((own, np.flatnonzero((vote >> np.arange(voters.count)) & 1)))
        rows.append((own, np.ones(len(own))))
    weights, intercept = fit_logistic(SparseRows.of(rows), targets, int(common.sum()) + voters.count, steps=120, rate=0.1, lasso=4e-3)
    used = np.flatnonzero(weights[voters.count:])
    return ToxicityModel(voters, TermValues(vocabulary[common][used], weights[voters.count:][used]), weights[:voters.count], intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score): the probability that each whole text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _per_text(texts, lambda block: shared.value.scores(block), "score", "double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a quarter of the ids (held_out) never lends its labels to the training."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scores = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
