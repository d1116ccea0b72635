"""What the per-document and per-page reports return, checksums included, against plain versions over the smallest tables."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterstar.llm import decontamination, near_duplicates, secrets, token_files, url_rules, warc
from rosterstar.llm.tokens import vocabulary_path

SITES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
SECRETS = [
    ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 0, 16),
    ("hex", "[0-9a-f]+", 0, 0, 32),
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def test_known_secrets(spark, sf001, texts):
    for row in secrets.document_secrets(spark, sf001).collect():
        found = []
        for order, (kind, pattern, flags, group, least) in enumerate(SECRETS):
            found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, texts[row.doc_id] or "", flags) if len(m[group]) >= least]
        assert row.base_sha256 == digest(s for _, _, s in sorted(found))
        assert {s for _, _, s in found} <= set(row.spans.split(",")) | {""}
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(o == order for _, o, _ in found) for order in range(3)]


def test_benchmark_items(spark, sf001, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {}
    for item in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        of_item = words(item.text)
        for i in range(max(len(of_item) - 9, 1) if of_item else 0):
            windows.setdefault(tuple(of_item[i:i + 10]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for row in decontamination.benchmark_contamination(spark, sf001).collect():
        own, hit, items = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                found = windows.get(tuple(own[i:i + size]))
                if found:
                    items |= found
                    hit.update(range(i, i + size))
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(own), len(hit), len(items), digest(sorted(items)), bool(hit))


def test_groups_of_near_duplicates(spark, sf001, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in texts:
            common = len(sets[a] & sets[b]) if a < b else 0
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.document_duplicates(spark, sf001).collect()}
    assert found == {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in texts}


def test_token_ids_in_files(spark, sf001, texts):
    tokenizer, start = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")), 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.document_token_files(spark, sf001).collect()}
    assert len(found) == len(texts)
    for doc in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        assert found[doc] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_site_rules_of_pages(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = url_rules.page_verdicts(spark, sf001).collect()
    assert sorted(r.page_id for r in rows) == sorted(urls)
    for row in rows:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
        fitting = [(len(h + p), h + p, verdict) for (h, p), verdict in SITES.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (row.host, row.path, row.rule) == (host, path, max(fitting)[1] if fitting else None)
        assert row.verdict == max(fitting)[2] if fitting else row.verdict in ("allow", "block")


def test_archived_pages_report_equal_payloads_in_full(spark, tmp_uri):
    pages = {7: "same", 3: "same", 5: None, 9: "", 4: "lone é"}
    spark.createDataFrame([(i, "http://a/", html) for i, html in pages.items()], "page_id long, url string, html string").write.parquet(f"{tmp_uri}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, tmp_uri).collect()}
    size_and_digest = lambda html: (len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode())
    first = {7: 3, 9: 5}
    assert found == {i: (*size_and_digest(html or ""), "revisit" if i in first else "response", first.get(i)) for i, html in pages.items()}
