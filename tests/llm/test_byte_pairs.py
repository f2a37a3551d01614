"""Token ids against the tiktoken library, and texts decoded back unchanged."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from sensor_warehouse.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts():
    rng = random.Random(5)
    letters = ["abcde", "etaoin shrdlu ", "äöüßé ñ", "中文字符 ", "0123456789 .,'", "  \t\n\r x", "\U00016ea7\U0003fc27a ", "🙂👩‍👩‍👧 "]
    return ["".join(rng.choices(rng.choice(letters) + rng.choice(letters), k=rng.randrange(1, 200))) for _ in range(400)]


def test_ids_and_bytes_match_the_library(spark, library):
    texts = random_texts() + ["It's we'll I'D <|endoftext|> \n\n  x  ", "a" * 100_001, "ab" * 30_000, "word " * 50_000, "\0", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = byte_pairs.decoded(byte_pairs.encoded(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert row.bytes.decode() == texts[row.doc_id]


def test_odd_rows(spark, odd_docs, no_docs, library):
    rows = {r.doc_id: r for r in byte_pairs.decoded(byte_pairs.encoded(odd_docs.union(odd_docs))).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {i: r.ids for i, r in rows.items()} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert {i: r.bytes.decode() for i, r in rows.items()} == texts
    assert byte_pairs.decoded(byte_pairs.encoded(no_docs)).count() == 0


def test_digests_of_a_table(spark, sf001, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in byte_pairs.token_digests(spark, sf001).collect():
        ids = library.encode_ordinary(docs[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()


def test_forgotten_words_are_learnt_again(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    tokens = byte_pairs.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    for text in random_texts()[:40]:
        assert tokens.encode([text, text])[1].as_py() == library.encode_ordinary(text)


def test_short_words_are_contracted_as_strings(library):
    tokens = byte_pairs.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    rng = random.Random(7)
    words = ["".join(rng.choices(letters, k=k)) for letters in ("a", "ab", "=-", "aeinrst", "éüñ", "中文", "🙂👩")
             for k in (*range(1, 20), 31, 32, 63, 64, 65, 130)]
    taken = []
    learn_long, tokens._learn_long = tokens._learn_long, lambda numbers, spelled: (taken.extend(spelled), learn_long(numbers, spelled))
    assert tokens.encode(words).to_pylist() == [library.encode_ordinary(word) for word in words]
    assert taken and min(map(len, taken)) > byte_pairs.SHORT
