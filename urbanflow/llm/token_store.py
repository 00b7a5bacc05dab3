"""Token ids of documents as ORC files.

``write_token_ids`` tokenizes whole texts and writes one row per document,
in ascending order of the document id.  ORC stores the id lists with integer
run-length encoding in stripes that are read in parallel, keeps minimum and
maximum document ids per stripe and row group, and adds a Bloom filter on the
document id, so that ``read_token_ids`` with a list of ids skips whatever
cannot hold them.

Rows whose document id is NULL come first; a NULL or empty text has only the
end id; repeated document ids stay separate rows, in the order of their
texts' hashes.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import text_blocks, text_bytes
from urbanflow.session import scratch_path
from urbanflow.sources.tables import read_table

# Words whose token ids a Python worker remembers at a time (about 200 bytes each).
CACHED_WORDS = 600_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


# How byte-level tokenizers write bytes as characters: printable ones stand for themselves, the others follow U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

# Signs that may end a word.
SIGNS = string.punctuation.encode()


def is_latin(text: str) -> bool:
    """Whether a text has only letters, all of them before U+0130."""
    return text.isalpha() and (text.isascii() or max(text) < "\u0130")


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit integers in bytes, computed when first asked for.

    For tokenizers that drop white space and never join characters across
    it, so that a text's ids are those of its words in a row.  If the full
    tokenizer's ids for some sample words show that it ignores case and keeps
    signs apart from the letters before them, words are remembered in lower
    case, signs at their end are looked up apart, and words of Latin letters
    go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.older: dict[bytes, bytes] = {}
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        samples = ["the", "Nation", "straße", "Éléphants", "año", "don"]
        self.direct = self.model is not None and self._in_full("DON'T") == self._in_full("don't") and all(
            self._by_model(w) == self._in_full(w) and self._by_model(w) + self._in_full(s) == self._in_full(w + s)
            for w in samples for s in (",", ".'*"))

    def _in_full(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _by_model(self, word: str) -> bytes:
        letters = word.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _packed([t.id for t in self.model.tokenize(letters)])

    def _has_special(self, lower: bytes) -> bool:
        return any(t in lower for t in self.special)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode("utf-8", "replace")
            if not self.direct:
                ids = self._in_full(text)
            elif is_latin(text):
                ids = self._by_model(text)
            elif (stem := word.rstrip(SIGNS)) != word and is_latin(stem[-2:].decode("utf-8", "replace")[-1:]) and not self._has_special(word.lower()):
                ids = self[stem] + self[word[len(stem):]]
            else:
                ids = self._in_full(text)
        self[word] = ids
        return ids

    def _folded(self, text: bytes) -> bytes:
        """``text`` with A-Z in lower case, unless that could change its ids.

        Special tokens are told apart by case, and some letters form one
        character with a combining mark (U+0300 to U+037F) in one case only.
        """
        lower = text.lower()
        return lower if self.direct and b"\xcc" not in text and b"\xcd" not in text and not self._has_special(lower) else text

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of each text; a word that occurs several times in them is looked up once."""
        if len(self) > CACHED_WORDS // 2:
            # Words in use move over from the older half when they are next asked for; the others are forgotten.
            self.older = dict(self)
            self.clear()
        words = pc.ascii_split_whitespace(pa.array(map(self._folded, texts), pa.binary()).view(pa.string()))
        known = words.values.dictionary_encode()
        ids = pa.array(map(self.__getitem__, known.dictionary.view(pa.binary()).to_pylist()), pa.large_binary()).take(known.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, np.int64)[words.offsets.to_numpy()].tolist() if len(ids) else [0]
        packed = memoryview(data or b"")
        return [packed[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def encode(self, text: bytes) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The words of a tokenizer's definition (JSON), kept by a Python worker from one task to the next."""
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_str(definition))


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text") -> None:
    """Tokenize ``text_col`` and write ORC rows (doc_id, part, part_start, n_tokens, ids) to ``path``.

    ``ids`` ends with ``end_id``.  Parts are ranges of the document id; they
    are numbered in order, and ``part_start`` counts the ids of the part's
    earlier documents, so a document's place in the whole sequence needs
    only the parts' totals.  The tokenizer must drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # as large as the vocabulary file
    id_type = docs.schema[id_col].dataType
    end = _packed([end_id])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        part, start = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, "text"):
            ids = [t + end for t in words.encode_all(text_bytes(block.column("text")))]
            ends = list(accumulate((len(i) // 4 for i in ids), initial=0))
            values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
            n = len(ids)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"),
                "part": pa.array([part] * n, pa.int32()),
                "part_start": pa.array([start + e for e in ends[:-1]], pa.int64()),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
            })
            start += ends[-1]

    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("part", T.IntegerType()),
                           T.StructField("part_start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    # The texts, not the ids, are put in order: sampling for the ranges then needs no tokenizing.
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """Documents of a token store; with ``doc_ids`` only those, skipping stripes and row groups without them."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document with ``start``, the number of ids of all documents before it.

    The parts' totals come from the ``n_tokens`` column alone; there are as
    many parts as ordered ranges, so adding them up is small work.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (spark.read.orc(path).groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    return (spark.read.orc(path).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def token_digests(stored: DataFrame) -> DataFrame:
    """Per document its start, number of ids and the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            pairs = list(zip(ends[:-1], ends[1:]))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": pa.array([int(b - a) for a, b in pairs], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in pairs], pa.int64()),
            })

    schema = T.StructType([stored.schema["doc_id"], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])
    return stored.select("doc_id", "start", "ids").mapInArrow(digest, schema)


def store_and_digest(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token store of ``docs`` to a new scratch folder and return the digests of what it holds.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-ids")
    write_token_ids(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return token_digests(token_positions(spark, path))


def run_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token store of all documents, read back as one digest row per document."""
    return store_and_digest(read_table(spark, data_dir, "documents"))
