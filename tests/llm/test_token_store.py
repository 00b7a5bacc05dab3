"""Token ids written to ORC come back exactly, in order, and can be looked up by document id."""

import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import token_store


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Made up for the test: special tokens, contractions, composed letters and rare spaces.
TEXTS = ["It's <|endoftext|> <|ENDOFTEXT|> x.. y., «Éa» 12,3 naïve. ΣΑΣ. İzmir, é ﬁ don't.", "a b c", "", ".", ",.,", "Straße, über. 東京 1999"]


def test_words_give_the_ids_of_the_whole_text(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = token_store.WordTokens(tokenizer)
    assert words.direct
    for text in TEXTS:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)


def test_equal_words_are_looked_up_once(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = token_store.WordTokens(tokenizer)
    # Made up for the test: case matters for special tokens and before some combining marks.
    texts = ["Nation nation NATION", "nation, Nation.*", "", "J\u030c j\u030c nation", "NATION<|endoftext|> <|ENDOFTEXT|>. nation<|endoftext|>."]
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert words.encode_all([t.encode() for t in texts[:2]]) == [struct.pack(f"<{len(i)}I", *i) for i in ids[:2]]
    assert set(words) == {b"nation", b"nation,", b"nation.*", b",", b".*"}
    assert words.encode_all([t.encode() for t in texts]) == [struct.pack(f"<{len(i)}I", *i) for i in ids]


def test_round_trip_of_odd_rows(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = ODD_ROWS + [(20 + i, t) for i, t in enumerate(TEXTS)]
    found = sorted(token_store.store_and_digest(with_clashing_columns(documents(spark, rows)), tokenizer_file, 2).collect(), key=lambda r: r["start"])
    expected = []
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2]
        expected.append((-1 if r[0] is None else r[0], len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found]
    assert sorted(got) == sorted(expected)
    assert [g[0] for g in got] == sorted(g[0] for g in got)
    position = 0
    for r in found:
        assert r["start"] == position
        position += r["n_tokens"]


def test_lookup_by_id_and_empty_table(spark, scratch, tokenizer_file):
    docs = documents(spark, [(i, f"text number {i}") for i in range(50)])
    token_store.write_token_ids(docs, f"{scratch}/ids", tokenizer_file, 2)
    assert {r["doc_id"] for r in token_store.read_token_ids(spark, f"{scratch}/ids", [7, 31, 99]).collect()} == {7, 31}
    assert token_store.store_and_digest(docs.limit(0), tokenizer_file, 2).count() == 0
