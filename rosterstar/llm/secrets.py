"""Secrets in texts: known patterns, and a battery of randomness tests for keys of unknown form.

Only built-in functions are used, so the scan runs inside Spark's generated code.

Known patterns are credentials assigned to names such as `password`, cloud access keys, and long hexadecimal strings.
Other candidates are runs of 20 or more key characters that mix letters and digits. A candidate's alphabet is inferred
(hexadecimal in either case, base32 or base64), and three tests ask whether it looks drawn from it at random: a chi-squared
test of even use, a test of the runs above and below the middle of the alphabet, and a test of correlation between
neighbours. The reverse error is controlled too: names such as `ServiceConfigUserPage42` also look even if they are short.
So each candidate gets the probability that a name of its length uses the alphabet as evenly and changes as often between
small letters, capitals and digits. The Benjamini-Hochberg rule then picks which candidates to report so that at most
FALSE_SHARE of them are expected to be names or prose. Only a histogram of these probabilities is gathered. Identifiers
drawn at random, such as version 4 UUIDs, are reported: nothing in them tells them from keys.

Null and empty texts have no secrets. Repeated rows are reported each for itself. Positions count code points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterstar.llm.tables import saved

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order of reports, each with its pattern.
KNOWN = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ANY = "(?i:password|passwd|secret|token|api_?key)|AKIA|" + CANDIDATE


class Encoding(NamedTuple):
    """An alphabet in order of its values, and how names written in it differ from random strings."""

    alphabet: str
    unevenness: float  # the alphabet's size times the chance that two letters of a name are equal, less 1
    changes: float  # share of neighbours of different kinds (small letters, capitals, others) in names that change often
    spread: float  # variance of the number of changes, for each pair of neighbours


ENCODINGS = {
    "hex": Encoding("0123456789abcdef", 1.2, 0.15, 0.1),
    "base32": Encoding("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1, 0.06, 0.05),
    "base64": Encoding("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 2.2, 0.33, 0.1),
}
FALSE_SHARE = 0.01
WIDEST = 4.0  # standard deviations that a random string may lie off in any of the tests
HIDDEN = "[secret]"
#: A span: its characters from start up to end, and its bytes from first up to last.
SPAN = "start:int,order:int,end:int,kind:string,first:int,last:int"
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once even where it is used in another function's lambda."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """A bound array cut into arrays of BLOCK items."""
    starts = F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK))
    return F.when(F.size(items) > 0, F.transform(starts, lambda i: F.slice(items, i + 1, BLOCK))).otherwise(F.slice(F.array(items), 1, 0))


def totals_before(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each item of an array, all items before it added up. Totals grow block by block, so long arrays aren't copied at each item."""
    grow = lambda items: F.aggregate(items, F.array(zero), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))

    def joined(blocks: Column) -> Column:
        before = grow(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return bound(before, lambda totals: F.flatten(F.transform(blocks, lambda block, i: F.transform(F.slice(block, 1, F.size(block) - 1), lambda x: add(totals[i], x)))))

    return bound(values, lambda items: bound(F.transform(in_blocks(items), grow), joined))


def matched_spans(text: Column, pattern: str, kind: str, order: int, value_group: int = 0, least: int = 1) -> Column:
    """SPANS with the match: the leftmost non-overlapping matches whose value has `least` characters."""
    whole, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.slice(F.arrays_zip(between.alias("gap"), whole.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value")), 1, F.size(whole))
    empty = F.expr(f"cast(array() as array<struct<{SPAN},match:string>>)")
    size = lambda characters, octets: F.struct(characters.alias("characters"), octets.alias("octets"))
    sizes = F.transform(parts, lambda p: size(F.char_length(p["gap"]) + F.char_length(p["match"]), F.octet_length(p["gap"]) + F.octet_length(p["match"])))
    before = totals_before(sizes, size(F.lit(0), F.lit(0)), lambda a, b: size(a["characters"] + b["characters"], a["octets"] + b["octets"]))

    def span(p: Column) -> Column:
        start, first = p["before"]["characters"] + F.char_length(p["part"]["gap"]), p["before"]["octets"] + F.octet_length(p["part"]["gap"])
        return F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.char_length(p["part"]["match"])).alias("end"), F.lit(kind).alias("kind"),
                        first.alias("first"), (first + F.octet_length(p["part"]["match"])).alias("last"), p["part"]["match"].alias("match"))

    found = F.filter(F.arrays_zip(parts.alias("part"), before.alias("before")), lambda p: F.char_length(p["part"]["value"]) >= least)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.transform(found, span)).otherwise(empty)


def outside_of(spans: Column, known: Column) -> Column:
    """The spans that overlap none of the known ones, which are sorted by start. Whole blocks of them are passed over."""
    block = lambda b: F.struct(b[0]["start"].alias("start"), F.array_max(F.transform(b, lambda k: k["end"])).alias("end"), b.alias("spans"))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    blocks = bound(known, lambda k: F.transform(in_blocks(k), block))
    return bound(blocks, lambda found: F.filter(spans, lambda s: ~F.exists(found, lambda b: overlap(b, s) & F.exists(b["spans"], lambda k: overlap(k, s)))))


def _normal_tail(z: Column) -> Column:
    """Probability that a normal value lies below z, for any z, by Bowling's logistic approximation."""
    return 1 / (1 + F.exp(-(0.07056 * F.pow(z, 3) + 1.5976 * z)))


def randomness(candidate: Column) -> Column:
    """(random, chance) of a string: whether it passes the tests, and how likely a name of its length looks as random."""
    written = F.regexp_replace(candidate, "[=_-]", "")

    def tests(name: str, bare: Column) -> Column:
        alphabet, unevenness, usual_changes, spread = ENCODINGS[name]
        size, length = len(alphabet), F.char_length(bare).cast("double")
        characters = F.split(bare, "")
        squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(length - F.char_length(F.replace(bare, c, F.lit(""))), 2.0))
        even = squares * size / length - length
        values = F.transform(characters, lambda c: F.position(c, F.lit(alphabet)).cast("double") - (size + 1) / 2)
        pairs = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values) - 1).alias("b"))
        add = lambda total, x: total + x
        variance = F.aggregate(F.transform(values, lambda v: v * v), F.lit(0.0), add) / length
        serial = F.aggregate(F.transform(pairs, lambda p: p["a"] * p["b"]), F.lit(0.0), add) / F.greatest(variance, F.lit(1e-9)) / F.sqrt(length)
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))).cast("double")
        runs = (changes - (length - 1) / 2) / F.sqrt((length - 1) / 4)
        passed = (even <= size - 1 + WIDEST * math.sqrt(2 * (size - 1))) & (F.abs(serial) <= WIDEST) & (F.abs(runs) <= WIDEST)
        evenness = (even - (size - 1) - length * unevenness) / F.sqrt(2 * (size - 1) + 4 * length * unevenness)
        kinds = F.char_length(F.regexp_replace(bare, "[a-z]+|[A-Z]+|[0-9+/]+", "."))
        sameness = (usual_changes * (length - 1) - (kinds - 1)) / F.sqrt(spread * F.greatest(length - 1, F.lit(1.0)))
        return F.struct(passed.alias("random"), _normal_tail((evenness + sameness) / math.sqrt(2)).alias("chance"))

    return F.when(F.regexp_like(written, F.lit("^([0-9a-f]+|[0-9A-F]+)$")), tests("hex", F.lower(written))).when(F.regexp_like(written, F.lit("^[A-Z2-7]+$")), tests("base32", written)).otherwise(tests("base64", written))


def _slim(spans: Column) -> Column:
    names = [field.split(":")[0] for field in SPAN.split(",")]
    return F.transform(spans, lambda s: F.struct(*[s[n].alias(n) for n in names]))


def scan_texts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `known` and `other` to every row: spans of known kinds, and tested candidates that overlap none of them."""
    # Each step is a generator over one value, which Spark doesn't merge with the next step: so nothing is matched twice.
    once = lambda value, name: F.explode(F.array(value)).alias(name)
    text, rows = F.col("__text"), documents.select("*", once(F.when(F.regexp_like(text_column, F.lit(ANY)), F.col(text_column)).otherwise(""), "__text"))
    assign, access, hexadecimal = KNOWN.values()
    known = F.concat(*map(_slim, [matched_spans(text, assign, "assign", 0, 1, 8), matched_spans(text, access, "access", 1), matched_spans(text, hexadecimal, "hex", 2)]))
    other = F.filter(matched_spans(text, CANDIDATE, "random", 3), lambda s: F.regexp_like(s["match"], F.lit("[0-9]")) & F.regexp_like(s["match"], F.lit("[A-Za-z]")))
    rows = rows.select("*", once(F.array_sort(known), "known")).select("*", once(other, "__other")).drop("__text")
    tested = F.transform(outside_of(F.col("__other"), F.col("known")), lambda s: F.struct(F.struct(*[s[f.split(":")[0]].alias(f.split(":")[0]) for f in SPAN.split(",")]).alias("span"), randomness(s["match"]).alias("test")))
    return rows.select("*", once(tested, "other")).drop("__other")


def reported_spans(limit: float) -> Column:
    """Known spans and random ones up to a chance, sorted by start, then kind."""
    random = F.filter("other", lambda s: s["test"]["random"] & (s["test"]["chance"] <= limit))
    return F.array_sort(F.concat("known", F.transform(random, lambda s: s["span"])))


def find_secrets(documents: DataFrame, false_share: float = FALSE_SHARE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id and spans, an array of SPAN sorted by start, then kind.

    Kinds are assign, access, hex and random. A random span never overlaps a known one.
    """
    found = saved(scan_texts(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).drop("text"), "secrets")
    limit = discovery_limit(found.select(F.explode("other.test").alias("test")).select("test.*"), false_share)
    return found.select(F.col("id").alias(id_column), reported_spans(limit).alias("spans"))


def discovery_limit(tests: DataFrame, false_share: float) -> float:
    """Largest chance to report by the Benjamini-Hochberg rule, from counts of (random, chance) by tenths of a power of ten."""
    step = F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-300)))), F.lit(3000))
    bins = sorted(((r["step"], r["passed"]) for r in tests.groupBy(step.alias("step")).agg(F.sum(F.col("random").cast("long")).alias("passed"), F.count("*").alias("all")).collect()), reverse=True)
    total, reported, limit = tests.count(), 0, 0.0
    for tenth, passed in bins:
        reported += passed
        highest = 10 ** (-tenth / 10)
        if reported and highest * total <= false_share * reported:
            limit = highest
    return limit


def without_spans(text: Column, spans: Column) -> Column:
    """The text with `[secret]` in place of each span, or of spans that overlap."""

    def cut(octets: Column) -> Column:
        reached = totals_before(F.transform(spans, lambda s: s["last"]), F.lit(0), F.greatest)
        piece = lambda first, last: F.substring(octets, first + 1, last - first).cast("string")
        parts = F.transform(F.arrays_zip(spans.alias("span"), reached.alias("reached")), lambda p: F.when(p["span"]["first"] >= p["reached"], F.concat(piece(p["reached"], p["span"]["first"]), F.lit(HIDDEN))).otherwise(""))
        return F.concat(F.array_join(parts, ""), piece(F.array_max(F.transform(spans, lambda s: s["last"])), F.octet_length(octets)))

    return F.when(F.size(spans) > 0, bound(text.cast("binary"), cut)).otherwise(text)


def hide_secrets(documents: DataFrame, false_share: float = FALSE_SHARE, text_column: str = "text") -> DataFrame:
    """The documents with every span replaced by `[secret]`, each in its own row; other columns stay as they are.

    The texts are scanned twice: first to decide which chances to report, then to replace. So ids play no part, and may be
    missing or repeated.
    """
    names = [f"column_{i}" for i in range(len(documents.columns))]  # theirs could be those of the scan
    texts, text = documents.toDF(*names), names[documents.columns.index(text_column)]
    tests = saved(scan_texts(texts.select(text), text).select(F.explode("other.test").alias("test")).select("test.*"), "secret-tests")
    limit = discovery_limit(tests, false_share)
    found = scan_texts(texts, text).select(*names, F.explode(F.array(reported_spans(limit))).alias("spans"))
    return found.withColumn(text, without_spans(F.col(text), F.col("spans"))).select(*names).toDF(*documents.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document of a corpus and report counts, positions and a checksum of the known kinds."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KNOWN), F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
