"""Token files read back, against the tokenizer itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logloom.llm import token_files
from logloom.llm.word_ids import WordEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "Word", " ", "  ", "\n", "\t", " ", "　", " ", "é", "日本", "'s", "'", "12", "!", "\r", "<|endoftext|>", "\x1c", "😀", "привет", ".", "(", "\x00"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def test_word_by_word_gives_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("logloom.llm.word_ids.REMEMBERED_BYTES", 100_000)
    rng = random.Random(4)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 15))) for _ in range(5000)]
    encoder = WordEncoder(Tokenizer.from_file(VOCABULARY))
    for begin in range(0, len(texts), 1000):
        some = texts[begin : begin + 1000]
        ids, at = encoder.encode(pa.array(some))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_files_round_trip(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2000)
    rng = random.Random(9)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60))) for _ in range(400)] + [None, "", "long words " * 50_000]
    rows = [((i * 37) % 1009, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    token_files.write(docs, VOCABULARY, str(tmp_path / "files"), end_id=2)
    found = token_files.read(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    start = 0
    for (doc_id, text, _), row in zip(sorted(rows), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_one(spark, str(tmp_path / "files"), found[7].doc_id).collect() == [found[7]]
    assert token_files.read_one(spark, str(tmp_path / "files"), -5).collect() == []


def test_repeated_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two"), (1, None)], "doc_id long, text string")
    token_files.write(docs, VOCABULARY, str(tmp_path / "files"), end_id=2)
    found = token_files.read(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens) for r in found][0] == (None, 2) and sorted(r.n_tokens for r in found) == [1, 2, 2, 2]


def test_empty_table(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, str(tmp_path / "files"), end_id=2)
    assert token_files.read(spark, str(tmp_path / "files")).collect() == []
