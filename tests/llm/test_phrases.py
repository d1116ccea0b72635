"""Collocations against a count of all word sequences."""

import collections
import random
import re

import numpy as np

from rosterstar.llm.phrases import PhraseIndex, find_collocations

RANDOM = random.Random(8)
COMMON = ["the", "of", "New", "york", "a", "a", "é", "$x", "12"]


def sentence():
    words = [RANDOM.choice(COMMON) if RANDOM.random() < 0.6 else f"w{RANDOM.randrange(60)}" for _ in range(RANDOM.randrange(14))]
    if RANDOM.random() < 0.3:
        words[3:3] = ["once", "UPON", "a", "time", "there", "was"]
    return RANDOM.choice([" ", "  ", "\t"]).join(words)


ROWS = [("".join(sentence() + RANDOM.choice([". ", ",", "\n", "! ", "\x0b", " "]) for _ in range(RANDOM.randrange(8))), RANDOM.choice(["en", "en", "fr", None])) for _ in range(400)]
ROWS += [(None, "en"), ("", "fr"), (" . ", None), ("a a a a a a a a a", "en"), ("lonely", "xx"), ("once upon a time there was", "xx"), *ROWS[:5]]


def plain(rows, min_count, longest, most):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    often = {k: v for k, v in counts.items() if len(k) > 2 and v >= min_count}
    absorbed = {(k[0], *k[1:][i:i + size]) for k, v in often.items() for size in range(2, len(k) - 1) for i in range(len(k) - size) if v >= counts[(k[0], *k[1:][i:i + size])]}
    found = collections.defaultdict(list)
    for (lang, *words), a in often.items():
        if (lang, *words) not in absorbed:
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items() for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most])}


def test_collocations_match_a_count_of_all_sequences(spark):
    table = spark.createDataFrame([(t, lang, 1, "p") for t, lang in ROWS], "text string, lang string, n int, phrase string").repartition(7)
    for min_count, longest, most in ((1, 5, 2000), (3, 5, 2000), (12, 4, 25), (10_000, 5, 9)):
        got = [tuple(r) for r in find_collocations(table, min_count, longest, most).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(ROWS, min_count, longest, most)
    assert find_collocations(table.limit(0)).count() == 0


def test_index_grows_phrases_at_either_end():
    ids = np.array([0, 1, 2, 1, 2, 3, 0, 2, 1, 2, 0])
    counts = collections.Counter()
    for length, places, sizes in PhraseIndex(ids, 4).phrases(4):
        counts.update({tuple(ids[p:p + length].tolist()): int(n) for p, n in zip(places, sizes)})
    expected = collections.Counter(tuple(ids[i:i + n].tolist()) for n in (2, 3, 4) for i in range(len(ids) - n + 1) if 0 not in ids[i:i + n])
    assert counts == expected
