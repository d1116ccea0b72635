"""Token counts by overlapping chunks against the library's own counts of whole texts."""

import random

import pytest

from rosterstar.llm.token_counts import TokenCounter, count_tokens, read_model
from rosterstar.llm.tokens import vocabulary_path

RANDOM = random.Random(11)
PIECES = ["a", "aa", " ", "  ", "\n", "the", " the", "é", "日本", "</s>", "▁", "\U0001F600", "\U0010ABCD", "0", "\x00", "ab", "?", ".", "ing", "S"]
ODD = [None, "", " ", "a" * 3000, " " * 700, "\n" * 300, "日" * 500, "ab" * 900 + " " + "a" * 900]


@pytest.fixture(scope="module")
def model():
    return read_model(vocabulary_path("piece_bpe_32k.model"))


def test_spliced_chunks_give_the_count_of_the_whole_text(model):
    texts = [t for t in ODD if t] + ["".join(RANDOM.choice(PIECES) for _ in range(RANDOM.randrange(400))) for _ in range(600)]
    for chunk, overlap in ((20, 3), (64, 8), (300, 32)):
        counter = TokenCounter(model, chunk, overlap)
        for text in texts:
            assert counter.count(text) == len(counter.model.encode(text)), (chunk, text)


def test_boundaries_depend_on_no_model_that_rewrites_text(model):
    counter = TokenCounter(model, 20, 3)
    assert counter.keeps_text
    counter.keeps_text = False
    assert counter.count("some text " * 30) == len(counter.model.encode("some text " * 30))


def test_documents_are_counted_each_for_itself(spark, model):
    rows = [(i, t, "n") for i, t in enumerate(ODD)] + [(None, "twice", "n"), (None, "twice", "n"), (99, "word " * 20_000, "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    whole = TokenCounter(model).model
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(table, model, limit=100).collect())
    sizes = [(i or -1, len((t or "").encode()), len(whole.encode(t or ""))) for i, t, _ in rows]
    assert got == sorted((*s, s[2] > 100) for s in sizes)
    assert count_tokens(table.limit(0), model).count() == 0
