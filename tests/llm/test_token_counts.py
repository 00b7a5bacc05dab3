"""Token counts equal the lengths of the lists that the tokenizer library makes."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.documents import ODD_ROWS, documents, with_clashing_columns
from urbanflow.llm import token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made up for the test: special tokens, contractions, rare spaces, signs, digits and scripts of several Unicode versions.
TEXTS = ["It's <|endoftext|> <|ENDOFTEXT|><|endoftext|>", "I'll  can't WE'LL  \n\n x\t\ty ", "  a　b\x1c\x85c", "١٢٣ ⅷ 12,3.4",
         "東京 1999 naïve Σίσυφος", "😀👩‍👩‍👧 ok", "\U00011de0\U00012475 1\U00020000", "a" * 3000, "ab" * 2001 + "'s", "=" * 999, "\x00\x7f�"]


def test_counts_equal_the_library(spark, tokenizer_file):
    generator = random.Random(1)
    letters = "aeinrst  .,'\n0é東😀"
    rows = [(i, t) for i, t in enumerate(TEXTS + ["".join(generator.choices(letters, k=generator.randrange(80))) for _ in range(300)])]
    rows += [r[:2] for r in ODD_ROWS]
    library = Tokenizer.from_file(tokenizer_file)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    found = token_counts.count_tokens(with_clashing_columns(documents(spark, rows)), tokenizer_file)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)
    assert token_counts.count_tokens(documents(spark, rows).limit(0), tokenizer_file).count() == 0


def test_words_beyond_the_cache(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_WORDS", 3)
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    text = "one two three four five two one " * 3
    assert counter.count(text) == len(Tokenizer.from_file(tokenizer_file).encode(text).ids)
    assert len(counter.words) <= 3


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
            token_counts.TokenCounter(f.read())
