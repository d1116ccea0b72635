"""URL filters: thousands of pattern rules, of which each URL meets only a few.

Every rule is a regular expression over host and path, and names words that any matching URL must hold; they are derived
from the pattern. Rules are indexed by the word that is rarest among the URLs. A URL's words fetch its candidate rules by an
equi-join, and only these run their expressions. A rule without words is a candidate for every URL. Up to RULES_SENT rules
are sent to every worker, so that URLs are never shuffled by word, however common one is.

Rules come from filter_list_rules(), which reads the lines of a published filter list, or are built one by one.

A site rule such as `example.org/en/` fits its host and all subdomains where the path starts with the rule's; the longest
fitting site rule decides. Other URLs are blocked if a blocking pattern matches and no allowing one does. A null URL, or one
without `://`, has an empty host and path and is allowed. Repeated rows are judged each for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES_SENT = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    name: str
    action: str
    expression: str  # searched in host and path
    words: tuple[str, ...]  # lower-case letters and digits that each match holds as a whole word
    site: bool = False


def site_rule(action: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, written as one string."""
    host, slash, path = site.partition("/")
    whole = re.findall("[a-z0-9]+", host.lower()) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return UrlRule(site, action, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{slash}{re.escape(path)}", tuple(whole), True)


def word_rule(word: str) -> UrlRule:
    """Block URLs that hold a word between other characters than letters and digits."""
    return UrlRule(word, "block", f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", (word,))


def pattern_rule(line: str) -> UrlRule:
    """A rule from a line of a filter list.

    `||` anchors it to a host or its subdomains, `|` to the start or end, `*` stands for anything, and `^` for a separator
    or the end. A leading `@@` allows what matches. Letter case plays no part.
    """
    action, pattern = ("allow", line[2:]) if line.startswith("@@") else ("block", line)
    pattern = re.sub(r"^\|https?://", "|", pattern)
    host = pattern.startswith("||")
    start = r"^(?:[^/]*\.)?" if host else "^" if pattern.startswith("|") else ""
    body, ends = re.subn(r"\|$", "", pattern.lstrip("|"))
    written = {"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}
    expression = "(?i)" + start + "".join(written.get(c, re.escape(c)) for c in body) + ("$" if ends else "")
    # A word counts only if the pattern also says what stands on both sides of it.
    bounded = (" " if start else "*") + body.lower() + (" " if ends else "*")
    return UrlRule(line, action, expression, tuple(re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", bounded, re.ASCII)))


def filter_list_rules(lines: Iterable[str]) -> list[UrlRule]:
    """The rules of a filter list for whole pages.

    Left out are comments, rules that hide parts of a page, regular expressions between slashes, and rules with options
    after `$`, which depend on the page that asks for the URL.
    """
    lines = (line.strip() for line in lines)
    usable = (line for line in lines if line and line[0] not in "![" and not re.search(r"#[@?$%]*#|\$|^(@@)?/.*/$", line))
    return [pattern_rule(line) for line in dict.fromkeys(usable) if line.strip("@|*^")]


SITE_RULES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"), site_rule("allow", "com/fr/"), site_rule("block", "com/de/"))
#: Words of gambling, drug, adult, link-spam and tracking sites.
BLOCKED_WORDS = ("casino", "poker", "bets", "betting", "jackpot", "pills", "viagra", "cialis", "adult", "porn", "xxx", "sex", "escort", "spam", "warez", "track", "tracker", "adserver", "doubleclick")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL column; empty strings without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] | list[UrlRule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule (the deciding site rule or null), verdict, pattern (a matching other rule or null), rules_tried."""
    spark = pages.sparkSession
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    host, path = host_and_path(F.col("url"))
    urls = urls.select("id", host.alias("host"), path.alias("path"))
    words = F.array_distinct(F.regexp_extract_all(lower_ascii(F.concat("host", "path")), F.lit("[a-z0-9]+"), F.lit(0)))

    send = F.broadcast if len(rules) <= RULES_SENT else lambda few: few
    table = spark.createDataFrame([(i, r.name, r.action, r.expression, list(r.words), r.site) for i, r in enumerate(rules)], "number int, name string, action string, expression string, words array<string>, site boolean")
    rule_words = table.select("number", F.explode("words").alias("word"))
    counts = urls.select(F.explode(words).alias("word")).join(send(rule_words.select("word").distinct()), "word").groupBy("word").count()
    rarest = rule_words.join(counts, "word", "left").groupBy("number").agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    index = table.drop("words").join(rarest, "number", "left").fillna("", ["word"])

    # The empty word keeps every URL in the result and meets the rules that name no word.
    keyed = urls.withColumn("key", F.monotonically_increasing_id()).withColumn("word", F.explode(F.concat(F.array(F.lit("")), words)))
    tried = keyed.join(send(index), "word", "left").where("word = '' or name is not null")
    fits = F.expr("regexp_like(concat(host, path), expression)")
    decided = tried.groupBy("key").agg(
        *[F.first(c).alias(c) for c in ("id", "host", "path")],
        F.max(F.when(fits & F.col("site"), F.struct(F.length("name"), "name", "action"))).alias("site"),
        F.min(F.when(fits & ~F.col("site"), F.struct("action", "name"))).alias("other"),  # "allow" comes before "block"
        F.count("name").alias("rules_tried"))
    verdict = F.coalesce("site.action", "other.action", F.lit("allow"))
    return decided.select(F.col("id").alias(id_column), "host", "path", F.col("site.name").alias("rule"), verdict.alias("verdict"), F.col("other.name").alias("pattern"), "rules_tried")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), [*SITE_RULES, *map(word_rule, BLOCKED_WORDS)])
