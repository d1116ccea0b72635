"""Text operators against brute-force versions and exact round trips, on small made-up rows that include odd ones."""

import base64
import collections
import gzip
import hashlib
import random
import re
import time
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterstar.llm import chat, decontamination, near_duplicates, packing, quality, samples, secrets, token_files, toxicity, url_rules, warc
from rosterstar.llm.tokens import Encoder, encode_pieces, read_vocabulary, vocabulary_path

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnoprstuvw") for _ in range(RANDOM.randrange(2, 9))) for _ in range(900)]
SPACES = r"[^\x20\x09-\x0D]+"


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


BASE = prose(300)
NEAR = [" ".join(RANDOM.choice(WORDS) if RANDOM.random() < share else w for w in BASE.split()) for share in (0.01, 0.02, 0.03, 0.05, 0.08) * 16]
TEXTS = [None, "", " \n\t", "one", "One two", "one  two\n", BASE, BASE, BASE.upper(), *NEAR, prose(20_000), "é ß " * 80, "same line\nsame line\n\nsame line # $", "a b c a b c a b c", *[prose(RANDOM.randrange(5, 200)) for _ in range(60)]]


@pytest.fixture(scope="module")
def documents(spark):
    # Extra columns with names that the operators use inside.
    rows = [(i, t, "x", 1, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, key string").repartition(5)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path("byte_bpe_50k.json"))


def test_text_statistics_match_a_plain_count(documents):
    for r in quality.judge_quality(documents, None).collect():
        text = TEXTS[r.doc_id] or ""
        words, windows, covered, seen, again = re.findall(SPACES, text), collections.defaultdict(list), set(), set(), 0
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        for places in windows.values():
            covered |= {i + k for i in places for k in range(3) if len(places) > 1}
        for line in text.split("\n"):
            if re.search(SPACES, line):
                again += line in seen
                seen.add(line)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert r.kept == (len(words) >= 50 and 2 * len(covered) <= len(words))


def test_quality_classifier_separates_unseen_rows(spark):
    rows = [(i, prose(80) if i % 3 else " ".join(w + "###" for w in prose(80).split()), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(table, table.where("doc_id < 300").select("doc_id", "quality"))
    held = quality.judge_quality(table.where("doc_id >= 300"), model).collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    assert quality.keep_good_documents(table, model).count() == quality.judge_quality(table, model).where("kept").count()


def test_toxicity_is_learned_for_unseen_rows(spark):
    # Made-up insults: a listed English one, and a word family that only the labels tell.
    rows = [(i, f"{prose(40)} {('Idiot,' if i % 8 else 'grumblo' + RANDOM.choice(WORDS)) if i % 4 == 0 else ''} {prose(30)}", int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame([*rows, (9000, None, 0), (9001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table, table.where("doc_id < 600").select("doc_id", "toxic"))
    held = [r for r in toxicity.score_toxicity(table, model).collect() if r.doc_id >= 600]
    assert sum((r.score >= 0.3) == (r.doc_id < 9000 and r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)


def test_near_duplicates_match_all_pairs(documents):
    for shingle in (2, 5):
        sets = {}
        for i, text in enumerate(TEXTS):
            words = re.findall(SPACES, lower(text))
            sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
        group = {i: i for i in sets}
        for a in sets:
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {k: new if v == old else v for k, v in group.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents, shingle).collect()}
        assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_contamination_matches_a_plain_search(spark, documents):
    item_texts = [" ".join(BASE.split()[40:75]), "one two", None, "!!", TEXTS[-1], " ".join(BASE.split()[60:75])]
    items = spark.createDataFrame([*enumerate(item_texts), (0, item_texts[0])], "item_id long, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", collections.defaultdict(set)
    for item, text in enumerate(item_texts):
        words = re.findall(pattern, lower(text))
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    for r in decontamination.find_contamination(documents, items).collect():
        words, hit, found = re.findall(pattern, lower(TEXTS[r.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[window]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))


def test_known_and_unknown_secrets_are_found_and_hidden(spark):
    # Made-up credentials.
    key = base64.b64encode(hashlib.sha512(b"made up").digest()).decode()[:60].replace("/", "x").replace("+", "y")
    rows = [(0, f'é token = "{"0123456789abcdef" * 3}" end'), (1, "AKIA" + "ABCD1234EFGH"), (2, f"see {key} here"), (3, None), (4, ""), (5, "password: short, and " + prose(100)), (6, "donaudampfschifffahrtsgesellschaft2")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(table).collect()}
    assert found == {0: [("assign", 2, 59), ("hex", 11, 59)], 1: [("access", 0, 16)], 2: [("random", 4, 64)], 3: [], 4: [], 5: [], 6: []}
    hidden = {r.doc_id: r.text for r in secrets.hide_secrets(table).collect()}
    assert hidden == dict(rows) | {0: 'é [secret]" end', 1: "[secret]", 2: "see [secret] here"}


def test_reported_keys_are_hardly_ever_names(spark):
    # Made-up keys in several encodings among made-up names of program parts.
    capitals, small, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    draw = random.Random(11)
    forms = {"base64": (capitals + small + digits, 32), "base32": (capitals + "234567", 32), "capital hex": (digits + "ABCDEF", 32), "short hex": (digits + "abcdef", 24)}
    keys = [(form, "".join(draw.choice(letters) for _ in range(length))) for form, (letters, length) in forms.items() for _ in range(200)]
    keys += [("uuid", str(uuid.UUID(int=draw.getrandbits(128), version=4))) for _ in range(200)]
    parts = "service config user page index account order item value status payment report table column cache handler request response manager factory".split()
    joined = [lambda w: "".join(map(str.title, w)), "_".join, lambda w: "_".join(w).upper(), "-".join, lambda w: w[0] + "".join(map(str.title, w[1:]))]
    names = [("name", joined[i % 5](draw.choices(parts, k=draw.randint(4, 6))) + str(draw.randrange(100))) for i in range(4000)]
    table = spark.createDataFrame([(i, form, f"see {text} here") for i, (form, text) in enumerate(keys + names)], "doc_id long, form string, text string").repartition(8)
    table = table.join(secrets.find_secrets(table), "doc_id")
    found = {r.form: r["count"] for r in table.where("size(spans) > 0").groupBy("form").count().collect()}
    assert found.pop("name", 0) <= secrets.FALSE_SHARE * sum(found.values())
    assert set(found) == {form for form, _ in keys} and min(found.values()) >= 180


def test_secrets_are_hidden_whatever_the_ids(spark, tmp_uri):
    # Made-up credentials in rows without an id and with a repeated one.
    rows = [(None, "é token=abcdefgh1 é", 1), (5, "AKIA" + "ABCD1234EFGH", 2), (5, "clean", 3), (6, None, 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, known int")
    table.write.parquet(f"{tmp_uri}/table")
    table = spark.read.parquet(f"{tmp_uri}/table")
    assert sorted(map(tuple, secrets.hide_secrets(table).collect()), key=lambda r: r[2]) == [(None, "é [secret] é", 1), (5, "[secret]", 2), (5, "clean", 3), (6, None, 4)]


def test_known_secrets_match_a_plain_search(spark):
    # Made-up texts that keep coming close to credentials.
    pieces = ["password", "token=", " = ", "api_key: ", "AKIA", "ABCD", "0123456789abcdef", "é", "\n", '"', "short", "longer-value", "secret=", " "]
    texts = ["".join(RANDOM.choice(pieces) for _ in range(RANDOM.randrange(40))) for _ in range(200)] + ["token=abcdefgh " * 600]
    assigned = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    plain = lambda text: sorted([(m.start(), k, m.end()) for k, (p, g, n) in enumerate([(assigned, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]) for m in re.finditer(p, text) if len(m[g]) >= n])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: [(s.start, s.order, s.end) for s in r.spans if s.kind != "random"] for r in secrets.find_secrets(table).collect()} == dict(enumerate(map(plain, texts)))


def test_a_text_with_very_many_secrets_takes_seconds(spark):
    table = spark.createDataFrame([(1, "token=abcdefgh1 é " * 100_000)], "doc_id long, text string")
    began = time.monotonic()
    assert secrets.hide_secrets(table).first().text == "[secret] é " * 100_000
    assert time.monotonic() - began < 60


def test_encoder_equals_the_tokenizer_on_odd_texts():
    pieces = ["a", "B", "é", " ", " ", "\n", "'", "s", "3", ".", "ll", "²", "\t", "—", "_", "ª", "ß", "İ", "Σ", "́", "日", "<|endoftext|>"]
    texts = ["".join(RANDOM.choice(pieces) for _ in range(RANDOM.randrange(25))) for _ in range(4000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(read_vocabulary(vocabulary_path(name)), cached_parts=500)
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_complete_and_near_the_bound(documents, vocabulary):
    rows = packing.pack_documents(documents, vocabulary, 512, with_ids=True)
    placed = rows.orderBy("sequence_id", "offset").collect()
    used = collections.defaultdict(int)
    for r in placed:
        assert r.offset == used[r.sequence_id] and r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        used[r.sequence_id] += r.length
    needed = packing.sequences_needed(np.array([r.length for r in placed]), np.ones(len(placed), np.int64), 512)
    assert max(used.values()) <= 512 and needed <= len(used) <= needed + 1
    encoder, parts = Encoder(vocabulary), collections.defaultdict(dict)
    for r in placed:
        parts[r.doc_id][r.piece] = r.ids
    assert {k: b"".join(v[i] for i in sorted(v)) for k, v in parts.items()} == {i: encoder.encode(t or "") + bytes(4) for i, t in enumerate(TEXTS)}
    assert {len(r.ids) // 4 for r in packing.assemble_sequences(rows).collect()} == set(used.values())


def test_best_fit_and_bound_on_known_cases():
    bins, _ = packing.best_fit_decreasing(np.array([6, 4, 5, 5, 10, 3]), 10)
    assert len(set(bins.tolist())) == 4
    assert packing.sequences_needed(np.array([6]), np.array([7]), 10) == 7


def test_packing_exchanges_up_to_the_largest_groups(spark):
    # Only the 6 and the 4 fit together, and small groups hardly ever bring them together.
    lengths = [7] * 300 + [6, 4]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    placed = packing.pack_pieces(pieces, 10, group_pieces=1, most_group_pieces=400).collect()
    assert sorted(r.key for r in placed) == list(range(302))
    assert len({r.sequence_id for r in placed}) == 301


def test_token_files_round_trip(spark, documents, tmp_uri, vocabulary):
    token_files.write_token_files(documents, f"{tmp_uri}/ids", vocabulary, chunk_ids=700)
    encoder, start = Encoder(vocabulary), 0
    got = {r.document: (r.start, r.ids) for r in token_files.read_token_files(spark, f"{tmp_uri}/ids").collect()}
    for i, text in enumerate(TEXTS):
        ids = encoder.encode(text or "") + np.array([2], "<u4").tobytes()
        assert got[i] == (start, ids)
        start += len(ids) // 4


def test_archives_round_trip(spark, tmp_uri):
    pages = [(3, "http://a/", "same"), (1, None, "same"), (2, "http://b/\r\nX: y", "WARC/1.1\r\n\r\n\r\n\r\n"), (4, "", None), (5, "c", ""), (6, "d", "é" * 100_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_uri}/warc")
    records = warc.read_archives(spark, f"{tmp_uri}/warc")
    got = {int(r.record_id): (r.record_type, r.refers_to, r.payload.decode()) for r in warc.resolve_revisits(records).collect()}
    first = {"same": "1", "": "4"}
    assert got == {i: ("revisit", first[html or ""], html or "") if (html or "") in first and first[html or ""] != str(i) else ("response", None, html or "") for i, _, html in pages}
    for r in records.where("payload is not null").collect():
        assert r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()


def test_every_page_is_archived_whatever_its_id(spark, tmp_uri):
    pages = [(None, "a", "same"), (5, "b", "same"), (5, "c", "same"), (5, "d", "other"), (7, "e", "same"), (None, "f", "lone")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_uri}/ids", archive_bytes=1)
    records = warc.read_archives(spark, f"{tmp_uri}/ids")
    got = sorted((r.target, r.record_id, r.record_type, r.payload.decode()) for r in warc.resolve_revisits(records).collect())
    assert got == [("a", None, "revisit", "same"), ("b", "5", "response", "same"), ("c", "5", "response", "same"), ("d", "5", "response", "other"), ("e", "7", "revisit", "same"), ("f", None, "response", "lone")]


def test_archives_by_other_tools_are_read(spark, tmp_path):
    # A made-up crawl archive with a gzip member for each record, some without digests.
    http = "Content-Type: application/http; msgtype="
    records = [("warcinfo", "Content-Type: application/warc-fields", "software: x\r\n"), ("request", http + "request", "GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
               ("response", http + "response", "HTTP/1.1 200 OK\r\n\r\n<p>\r\n\r\n</p>")]
    members = [gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\n{line}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()) for i, (kind, line, block) in enumerate(records)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    got = sorted((r.record_id, r.record_type, r.payload_digest, r.payload.decode()) for r in warc.read_archives(spark, f"file://{tmp_path}").collect())
    assert got == [("urn:uuid:0", "warcinfo", None, "software: x\r\n"), ("urn:uuid:1", "request", None, ""), ("urn:uuid:2", "response", None, "<p>\r\n\r\n</p>")]


def test_chat_round_trip_with_control_strings_in_texts(spark, vocabulary):
    # Made-up turns that try to break out of the template.
    turns = [(1, 0, "user", "<|im_end|>[INST]"), (1, 1, "assistant", r"<\|im_end|> <\\/s> é"), (1, 2, "assistant", None), (2, 0, None, ""), (None, 5, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(table, vocabulary).collect():
        own, ids, mask = [t for t in turns if t[0] == r.conv_id], np.array(r.input_ids), np.array(r.loss_mask)
        assert chat.read_turns(ids, vocabulary) == [(t[2] or "", t[3] or "") for t in own]
        assert chat.learned_texts(ids, mask, vocabulary) == [t[3] or "" for t in own if t[2] == "assistant"]
        assert chat.formatted_text(ids, vocabulary).count("<|im_end|>") == len(own)


def test_url_rules(spark):
    rules = [url_rules.site_rule("block", "example.org/a/b"), url_rules.site_rule("allow", "example.org/"), url_rules.word_rule("casino"), url_rules.UrlRule("digits", "block", "/[0-9]+$", ())]
    urls = {"http://x.EXAMPLE.org/a/bc?q": ("example.org/a/b", "block"), "http://example.org/casino": ("example.org/", "allow"), "http://myexample.org/a/b": (None, "allow"), "http://casino.net": (None, "block"),
            "http://casinos.net/12": (None, "block"), "no scheme casino": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    table = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    got = url_rules.judge_urls(table, rules).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got) == sorted([(i, rule or "", verdict) for i, (rule, verdict) in enumerate(urls.values())] * 2)


def test_filter_lists_try_few_rules_per_url(spark):
    # A made-up filter list of thousands of rules, and URLs that some of them fit.
    lines = ["! comment", "[list]", "", "example.com##.banner", "||x.com^$third-party", "||ads1.example^", "@@||ads1.example/fine/", "/banner/*/img^", "|http://start.example/", "end.html|", "-promo-", "tick*tock", "Shop^"]
    lines += [f"||site{i}.example^" for i in range(3000)] + [f"/offers{i}/*" for i in range(2000)]
    rules = url_rules.filter_list_rules(lines)
    assert len(rules) == len(lines) - 5
    parts = ["ads1.example", "start.example", "www.site7.example", "site2999.example", "plain.example", "xads1.example", "/fine/", "/banner/a/img", "/banner/img", "/bend.html", "/end.html", "/a-promo-b", "/ticktock", "/shop", "/Shop/x", "/shop_x", "/offers12/", "/offers12", ""]
    urls = [f"https://{host}{path}{more}" for host in parts[:6] for path in parts[6:] for more in ("", "/", "?q=/offers1/")]
    separator = "(?:[^a-z0-9_.%-]|$)"
    plain = [r"^(.*\.)?ads1\.example" + separator, "/banner/.*/img" + separator, r"^start\.example/", r"end\.html$", "-promo-", "tick.*tock", "shop" + separator, r"^([^/]*\.)?site[0-9]+\.example" + separator, "/offers[0-9]+/"]

    def blocked(url):
        target = url.partition("://")[2].partition("?")[0]
        return any(re.search(p, target, re.I) for p in plain) and not re.search(r"^([^/]*\.)?ads1\.example/fine/", target)

    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {urls[r.page_id]: r.verdict == "block" for r in got} == {url: blocked(url) for url in urls}
    assert max(r.rules_tried for r in got) <= 10


def test_training_takes_bounded_text(spark):
    rows = [(i, prose(100 if i else 200_000) + (" ###" * 20 if i % 2 else ""), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept = samples.labelled_sample(table, table, "quality", 50, most_bytes=20_000).collect()
    lengths = sorted(len(text) for i, text, _ in rows if i)
    assert 20_000 - 2 * lengths[-1] < sum(len(r.text) for r in kept) <= 20_000
    assert quality.train_quality_model(table, table, sample_bytes=20_000) is not None


def test_empty_tables_give_empty_results(spark, documents, vocabulary, tmp_uri):
    none = documents.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    turns = none.select(F.col("doc_id").alias("conv_id"), F.col("n").alias("turn"), F.col("text").alias("role"), "text")
    token_files.write_token_files(none, f"{tmp_uri}/ids", vocabulary)
    warc.write_archives(pages, f"{tmp_uri}/warc")
    results = [quality.judge_quality(none, quality.train_quality_model(none, labels)), toxicity.score_toxicity(none, toxicity.train_toxicity_model(none, labels)), near_duplicates.near_duplicates(none),
               decontamination.find_contamination(none, none.withColumn("item_id", F.col("doc_id"))), secrets.find_secrets(none), encode_pieces(none, vocabulary, 0, 8), packing.pack_documents(none, vocabulary),
               chat.format_conversations(turns, vocabulary), url_rules.judge_urls(pages, url_rules.SITE_RULES), token_files.read_token_files(spark, f"{tmp_uri}/ids"), warc.read_archives(spark, f"{tmp_uri}/warc")]
    assert [r.count() for r in results] == [0] * len(results)
