"""Quality rules: does a text look like its language?

Every language gets a reference from the corpus itself: how its characters
spread over classes (lower case, upper case, digits, white space,
punctuation, symbols, other letters) and how its words spread over the
language's most common words.  A document is compared with the nearest
language by the Jensen-Shannon distance of both histograms and is rejected if
either is too large.  Short texts spread unevenly by chance, so each distance
counts only from a minimum length on.  Before that, simple rules reject texts
of fewer than ten words and texts that consist to over a fifth of repeated
five-word windows.

Words are runs without ASCII white space.  A NULL text counts as empty.  The
language column only labels the references; documents with a NULL label are
judged like all others.  If no document has a label, only the simple rules
apply.  Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import filter_texts, text_blocks, text_bytes
from urbanflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?()\"'-"
MIN_WORDS, WINDOW_WORDS, MAX_REPEATED_PERCENT = 10, 5, 20

COMMON_WORDS = 50
# Different words that a task counts before it hands the counts on.
HELD_WORDS = 500_000
CONTINUATION = bytes(range(0x80, 0xC0))
TO_SPACES = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def _byte_classes() -> np.ndarray:
    """Class of each byte: lower, upper, digit, space, punctuation, symbol, other letter, continuation of a letter."""
    classes = np.full(256, 5, dtype=np.uint8)
    for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\n\r\x0b\x0c", PUNCTUATION)):
        classes[list(members)] = number
    classes[0x80:0xC0], classes[0xC0:] = 7, 6
    return classes


BYTE_CLASSES = _byte_classes()


@dataclass(frozen=True)
class Limits:
    """Largest distances of acceptable documents, and the number of words from which each counts.

    Word histograms of n words scatter by about 1/sqrt(n), which is added to their limit.
    """

    classes: float = 0.27
    classes_from: int = 60
    words: float = 0.25
    words_from: int = 120


def class_counts(text: bytes) -> np.ndarray:
    return np.bincount(BYTE_CLASSES[np.frombuffer(text, dtype=np.uint8)], minlength=8)[:7]


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z) without punctuation, as the references count them."""
    return text.lower().translate(TO_SPACES).split()


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms."""
    p, q = p / max(p.sum(), 1), q / max(q.sum(), 1)
    middle = (p + q) / 2
    diverge = sum(float(np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0]))) for x in (p, q))
    return max(diverge / 2, 0.0) ** 0.5


def language_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> dict[str, tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Per language its class histogram, its common words and their histogram (the last entry counts all other words).

    All words of all labelled documents count.  Tasks add words up before they
    are shuffled; what reaches the driver is one short row set per language.
    """
    names = ["lang", "kind", "item", "count"]

    def rows_of(words: dict, classes: dict) -> pa.RecordBatch:
        found = [(lang, "total", b"", counter.total()) for lang, counter in words.items()]
        found += [(lang, "class", b"%d" % i, int(n)) for lang, counts in classes.items() for i, n in enumerate(counts)]
        found += [(lang, "word", w, n) for lang, counter in words.items() for w, n in counter.items() if w.upper() != w or max(w) > 127]
        return pa.record_batch([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.binary(), pa.int64()))], names)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, classes = defaultdict(Counter), defaultdict(lambda: np.zeros(7, dtype=np.int64))
        for block in text_blocks(batches, "text"):
            for lang, text in zip(block.column("lang").to_pylist(), text_bytes(block.column("text"))):
                words[lang].update(plain_words(text))
                classes[lang] += class_counts(text)
            if sum(map(len, words.values())) > HELD_WORDS:
                yield rows_of(words, classes)
                words.clear()
                classes.clear()
        yield rows_of(words, classes)

    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "item"))
    rows = (docs.where("lang is not null").select("lang", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "lang string, kind string, item binary, count long")
            .groupBy("lang", "kind", "item").agg(F.sum("count").alias("count")).withColumn("rank", rank)
            # One limit for all kinds of rows lets every task drop the rare words before they are ranked together.
            .where(F.col("rank") <= max(common_words, 7)).orderBy("lang", "kind", "rank").collect())
    references = {}
    for lang in sorted({r["lang"] for r in rows}):
        own = [r for r in rows if r["lang"] == lang]
        classes = np.zeros(7)
        for r in own:
            if r["kind"] == "class":
                classes[int(r["item"])] = r["count"]
        common = [(bytes(r["item"]), r["count"]) for r in own if r["kind"] == "word"][:common_words]
        total = sum(r["count"] for r in own if r["kind"] == "total")
        references[lang] = classes, [w for w, _ in common], np.array([n for _, n in common] + [total - sum(n for _, n in common)], dtype=float)
    return references


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Number of words that lie in a window of ``size`` words found more than once."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).astype(np.uint64)
    count = len(words) - size + 1
    windows = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashes[i:i + count] ^ (hashes[i:i + count] >> np.uint64(29)))
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again).astype(np.int64)
    return int(np.count_nonzero(np.convolve(starts, np.ones(size, dtype=np.int64))))


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).translate(None, CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def judge_text(text: bytes, references: dict, limits: Limits) -> tuple:
    """The text's measures, whether the simple rules reject it, whether it is kept, and its distances."""
    measures = text_measures(text)
    n, repeated = measures[0], measures[4]
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    word_distance = class_distance = 0.0
    if references and n:
        words = plain_words(text)
        counter = Counter(words)
        word_distance, lang = min((js_distance(np.array([*(known := [counter[w] for w in common]), len(words) - sum(known)], dtype=float), spread), lang)
                                  for lang, (_, common, spread) in references.items())
        class_distance = js_distance(class_counts(text), references[lang][0])
    odd = (n >= limits.words_from and word_distance > limits.words + n ** -0.5) or (n >= limits.classes_from and class_distance > limits.classes)
    return *measures, failed, bool(not failed and not odd), word_distance, class_distance


def judge_documents(docs: DataFrame, references: dict, limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text)."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = [judge_text(text, references, limits) for text in text_bytes(block.column("text"))]
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            yield pa.record_batch([block.column("doc_id"), *(pa.array([f[i] for f in found], t) for i, t in enumerate(types))], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "word_distance", "class_distance"]
    types = [docs.schema["doc_id"].dataType] + [T.LongType()] * 5 + [T.BooleanType()] * 2 + [T.DoubleType()] * 2
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    references, kept = language_references(docs), 6
    return filter_texts(docs, lambda: lambda texts: [judge_text(t, references, limits)[kept] for t in texts])


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, language_references(docs))
