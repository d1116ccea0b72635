"""The corpus pipeline on a small made-up corpus with odd rows."""

import collections
import random

import numpy as np
import pytest

import corpus_pipeline
from rosterstar.llm.tokens import Encoder, read_vocabulary, vocabulary_path

RANDOM = random.Random(12)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnoprstuvw") for _ in range(RANDOM.randrange(2, 9))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


@pytest.fixture()
def corpus(spark, tmp_uri):
    passage, copied = prose(30), prose(120)
    texts = {1: prose(100), 2: copied, 3: copied, 4: prose(60) + " " + passage + " " + prose(60), 5: prose(90) + " password=made-up-for-the-test " + prose(9), 6: None, 7: "", 8: "too short", 9: prose(9000)}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + [(None, prose(70), None, None, None)], SCHEMA).write.parquet(f"{tmp_uri}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_uri}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_uri}/labels.parquet")
    return tmp_uri, texts


def test_each_stage_takes_effect_and_clean_documents_stay_whole(spark, corpus):
    folder, texts = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    lengths = collections.Counter()
    for p in pieces:
        lengths[p.doc_id] += p.length
    assert set(lengths) == {1, 2, 5, 9, None}
    encoder = Encoder(read_vocabulary(vocabulary_path("byte_bpe_50k.json")))
    size = lambda text: len(np.frombuffer(encoder.encode(text), "<u4")) + 1
    assert {i: lengths[i] for i in (1, 2, 9)} == {i: size(texts[i]) for i in (1, 2, 9)}
    assert lengths[5] == size(texts[5].replace("password=made-up-for-the-test", "[secret]"))


def test_an_empty_corpus_gives_no_sequences(spark, corpus, tmp_uri):
    folder, _ = corpus
    for table in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_uri}/empty/{table}.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_uri}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_uri}/empty").count() == 0
