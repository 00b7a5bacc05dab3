"""Number of byte-pair tokens of texts, without making the tokens.

Texts are split into words as the tokenizer does.  Each word starts as its
UTF-8 bytes in a linked list; a heap hands out the neighbouring pair with the
lowest merge rank, the leftmost of equals, until no pair can be merged.  The
word has as many tokens as it had bytes, less one for each merge.  The time is
n log n in the length of a word, so words of any length are counted whole.

A NULL or empty text has no tokens.  Rows keep their ids, also NULL and
repeated ones, and each is counted on its own; other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import text_blocks, text_bytes
from urbanflow.llm.token_store import BYTE_LETTERS
from urbanflow.sources.tables import read_table

# How byte-level tokenizers split a text into words: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Rare scripts, whose letters the tokenizer may know from another version of Unicode than WORDS does.
RARE_SCRIPTS = regex.compile("[\U00010000-\U0001efff\U00020000-\U0010ffff]")

# Words whose counts a task remembers at a time, and the longest word that is remembered.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 100


class PairMerges:
    """The merges of a byte-pair vocabulary: ranks of pairs of symbols, and the symbol that each merge makes."""

    def __init__(self, model: dict):
        symbols = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(symbols[a], symbols[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [symbols[a + b] for a, b in pairs]
        self.bytes = [symbols[chr(BYTE_LETTERS.get(b, b))] for b in range(256)]

    def count(self, word: bytes) -> int:
        """Number of symbols left when every pair that can be merged has been."""
        ranks, end = self.ranks, len(word)
        symbols: list[int | None] = [self.bytes[b] for b in word]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # A heap entry is the rank of a pair and the place of its first symbol, in one number.
        heap = [rank << 40 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = divmod(heappop(heap), 1 << 40)
            j = after[i]
            if j == end or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # an earlier merge took one of the two
            symbols[i], symbols[j] = self.merged[rank], None
            merges += 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, rank << 40 | i)
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, rank << 40 | h)
        return end - merges


class WordCounts(dict):
    """Token counts of words, computed when first asked for."""

    def __init__(self, merges: PairMerges):
        super().__init__()
        self.merges = merges

    def __missing__(self, word: str) -> int:
        count = self.merges.count(word.encode())
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


class TokenCounter:
    """Counts the tokens of texts for the definition (JSON) of a byte-level byte-pair tokenizer.

    Its special strings count as one token each wherever they stand in a text.
    """

    def __init__(self, definition: str):
        from tokenizers import pre_tokenizers

        parts = json.loads(definition)
        split, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        if (split.get("type") != "ByteLevel" or split["add_prefix_space"] or parts["normalizer"] or parts["model"]["ignore_merges"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only plain byte-level byte-pair tokenizers are supported")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
        self.words = WordCounts(PairMerges(parts["model"]))
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count(self, text: str) -> int:
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(sum(map(self.words.__getitem__, self._split(p))) for p in pieces)

    def _split(self, text: str) -> list[str]:
        if RARE_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in self.library_split(text)]
        return WORDS.findall(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id_col``, n_bytes, n_tokens) per row of ``docs``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # as large as the vocabulary file

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for block in text_blocks(batches, "text"):
            texts = text_bytes(block.column("text"))
            yield pa.record_batch([block.column(0), pa.array(map(len, texts), pa.int64()),
                                   pa.array([counter.count(t.decode("utf-8", "replace")) for t in texts], pa.int64())],
                                  [id_col, "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(count, schema)


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), file).withColumn("over_limit", F.col("n_tokens") > limit)
