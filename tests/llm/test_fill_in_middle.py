"""Fill-in-middle texts against a plain version, and back."""

import hashlib
import random

from pyspark.sql import functions as F

from rosterstar.llm.fill_in_middle import DOCUMENT_MIDDLES_SQL, document_middles, move_middles, restore_text
from tests.compare import duck_rows, normalise

RANDOM = random.Random(3)
TEXTS = [None, "", "a", "<P> marked", "almost <M", "$1 \\1 \\E {2}", "\n\r \n", "é\U0001F600" * 100, "x" * 63, "x" * 64, "x" * 65, "long " * 30_000,
         *["".join(RANDOM.choice("ab<>PSM \n\U0001F600é") for _ in range(RANDOM.randrange(90))) for _ in range(300)]]


def plain(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h, n = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)], len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_and_outputs_match_a_plain_version_and_lead_back(spark):
    table = spark.createDataFrame([(i, t, 7, "f") for i, t in enumerate(TEXTS)], "doc_id long, text string, n int, form string")
    rows = move_middles(table).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows} == {i: plain(i, t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.restored for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "some text"), (5, "ab"), (5, "ab")], "doc_id long, text string")
    assert sorted(r.n for r in move_middles(table).collect()) == [2, 2, 9]
    assert move_middles(table.limit(0)).count() == 0


def test_report_matches_sql(spark, sf001):
    got = [tuple(r) for r in document_middles(spark, sf001).collect()]
    assert normalise(got) == normalise(duck_rows(DOCUMENT_MIDDLES_SQL, sf001)[1])
