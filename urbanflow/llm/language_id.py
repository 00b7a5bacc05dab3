"""Language identification word by word with a linear-chain conditional random field.

Every word gets a language from its affixes, its letter n-grams, a lexicon of
words that mostly occur in one language, and the languages of the words
around it: the model learns which language follows which, and the
forward-backward algorithm gives each word's probabilities.  So a text that
changes its language is labelled piece by piece; its own language is the one
with the largest expected number of words.

The model is fitted on at most ``SAMPLE_ROWS`` different labelled texts per
language, chosen by a checksum of their text; of longer texts a piece of
``SAMPLE_BYTES`` bytes is used, which may lie anywhere in the text.  Half of the
training sequences are spliced from two languages, so that changes occur.

A text without any letter, a NULL text, and every text if there are no
labels, gets ``und`` with score 0.  Rows that repeat an id are labelled one by
one; extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import text_blocks, text_bytes
from urbanflow.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_ROWS, SAMPLE_BYTES = 150, 20_000
SAMPLE_PARTS = 64
FEATURES = 1 << 17
SEQUENCE, BATCH, EPOCHS, RATE = 32, 256, 3, 0.3
SEGMENT = 128
CACHED_WORDS = 400_000
EDGES = " \t\n\r\x0b\x0c.,;:!?()[]\"'*#$%&|<>"


class FeatureNumbers(dict):
    """Hashed number of each feature name, remembered: words share their affixes and letter n-grams."""

    def __missing__(self, name: str) -> int:
        self[name] = number = zlib.crc32(name.encode()) % FEATURES
        return number


def word_features(word: str, lexicon: dict[str, int], numbers: FeatureNumbers) -> list[int]:
    """Letter n-grams, affixes and, last, the lexicon entry of a word in lower case."""
    marked = f"^{word}$"
    found = [numbers[marked[i:i + 3]] for i in range(len(marked) - 2)]
    found += (numbers["p" + word[:4]], numbers["s" + word[-4:]], numbers[f"l{lexicon.get(word, '')}"])
    return found


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def word_probabilities(emit: np.ndarray, starts: np.ndarray, change: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Forward-backward: label probabilities of every word of a row of texts.

    ``emit`` has a positive weight per word and label, ``starts`` says which
    words begin a text, ``change`` and ``begin`` are the weights of following
    and first labels.  The row is cut into segments that are worked on side by
    side; what reaches a segment from outside comes from the segments' matrix
    products, so the result is exact for texts of any length.
    """
    n, labels = emit.shape
    count = -(-n // SEGMENT)
    emit = np.concatenate([emit, np.ones((count * SEGMENT - n, labels))]).reshape(count, SEGMENT, labels)
    starts = np.concatenate([starts, np.ones(count * SEGMENT - n, dtype=bool)]).reshape(count, SEGMENT)

    def ahead(x: np.ndarray, t: int) -> np.ndarray:
        """Row vectors x (segment, any, label) moved over word t."""
        fresh = x.sum(axis=-1, keepdims=True) * begin
        return np.where(starts[:, t, None, None], fresh, x @ change) * emit[:, t, None, :]

    through = np.broadcast_to(np.eye(labels), (count, labels, labels))
    for t in range(SEGMENT):
        through = ahead(through, t)
        through = through / through.sum(axis=(1, 2), keepdims=True)
    entry, leaving = np.ones((count, labels)) / labels, np.ones((count, labels)) / labels
    for s in range(1, count):
        entry[s] = _normal(entry[s - 1] @ through[s - 1])
        leaving[-s - 1] = _normal(through[-s] @ leaving[-s])
    forward, backward = np.empty((SEGMENT, count, labels)), np.empty((SEGMENT, count, labels))
    x = entry[:, None, :]
    for t in range(SEGMENT):
        x = _normal(ahead(x, t))
        forward[t] = x[:, 0]
    y = leaving
    for t in range(SEGMENT - 1, -1, -1):
        backward[t] = y
        weighted = y * emit[:, t]
        y = _normal(np.where(starts[:, t, None], (weighted @ begin)[:, None], weighted @ change.T))
    return _normal(forward * backward).transpose(1, 0, 2).reshape(-1, labels)[:n]


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    change: np.ndarray
    begin: np.ndarray
    lexicon: dict[str, int]
    rows: dict[bytes, int] = field(default_factory=dict)
    plain_rows: dict[str, int] = field(default_factory=dict)
    emit: list[np.ndarray] = field(default_factory=list)
    numbers: FeatureNumbers = field(default_factory=FeatureNumbers)

    def emissions(self, words: list[bytes]) -> np.ndarray:
        """Weight per label of each word; words without letters say nothing and have a zero in the last column."""
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.plain_rows, self.emit, self.numbers = {}, {}, [], FeatureNumbers()
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        plain = [w.decode("utf-8", "replace").lower().strip(EDGES) for w in new]
        forms = [w for w in dict.fromkeys(plain) if w not in self.plain_rows]
        if forms:
            lettered = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in forms])
            features = [word_features(w, self.lexicon, self.numbers) for w in forms]
            sizes = np.array([len(f) for f in features])
            score = np.add.reduceat(self.weights[np.array(list(chain.from_iterable(features)))], np.cumsum(sizes) - sizes, axis=0)
            score = np.where(lettered[:, None], np.exp(np.clip(score - score.max(axis=1, keepdims=True), -30, 0)), 1.0)
            self.plain_rows.update(zip(forms, range(len(self.plain_rows), len(self.plain_rows) + len(forms))))
            self.emit.append(np.column_stack([score, lettered]))
        self.rows.update(zip(new, map(self.plain_rows.__getitem__, plain)))
        if len(self.emit) > 1:
            self.emit = [np.concatenate(self.emit)]
        return self.emit[0][np.fromiter(map(self.rows.__getitem__, words), dtype=np.int64, count=len(words))]

    def label_texts(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Language and its expected share of the words, for each text."""
        words = [t.split() for t in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        result = [(UNKNOWN, 0.0)] * len(texts)
        if not sizes.sum() or not self.labels:
            return result
        emit = self.emissions([w for own in words for w in own])
        filled = np.flatnonzero(sizes)
        first = (np.cumsum(sizes) - sizes)[filled]
        starts = np.zeros(len(emit), dtype=bool)
        starts[first] = True
        expected = np.add.reduceat(word_probabilities(emit[:, :-1], starts, self.change, self.begin) * emit[:, -1:], first, axis=0)
        for text, share in zip(filled, expected):
            if share.sum() > 0:
                best = int(share.argmax())
                result[text] = self.labels[best], float(min(share[best] / share.sum(), 1.0))
        return result


def training_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> dict[str, list[bytes]]:
    """Up to ``rows`` different texts per label, the same in every run; ``docs`` has text (binary) and lang.

    The lowest hashes are found in parts of each language first, so the last step ranks a bounded number.
    """
    labelled = docs.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text", F.lit(29)))
    start = F.pmod("hash", F.greatest(F.length("text") - SAMPLE_BYTES, F.lit(0)) + 1).cast("int") + 1
    pieces = labelled.select("lang", "hash", F.substring(F.col("text"), start, F.lit(SAMPLE_BYTES)).alias("text"))
    chosen = pieces.select("lang", "hash").distinct().withColumn("part", F.pmod("hash", F.lit(SAMPLE_PARTS)))
    for keys in (("lang", "part"), ("lang",)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= rows).drop("rank")
    chosen = chosen.drop("part")
    sample = defaultdict(list)
    for r in pieces.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "text").collect():
        sample[r["lang"]].append(bytes(r["text"]))
    return sample


def fit_language_model(sample: dict[str, list[bytes]], seed: int = 3) -> LanguageModel:
    """Fit the random field by gradient steps on sequences of words, half of them with a change of language."""
    labels = sorted(sample)
    count, random = len(labels), np.random.default_rng(seed)
    model = LanguageModel(labels, np.zeros((FEATURES, count)), np.ones((count, count)), np.ones(count), {})
    if not labels:
        return model
    texts = [[p for w in b" ".join(sample[l]).split() if any(map(str.isalpha, p := w.decode("utf-8", "replace").lower().strip(EDGES)))] for l in labels]
    uses = defaultdict(lambda: np.zeros(count))
    for label, words in enumerate(texts):
        for word, n in Counter(words).items():
            uses[word][label] = n / len(words)
    model.lexicon = {w: int(u.argmax()) for w, u in uses.items() if u.max() > 0.8 * u.sum() and u.max() * min(map(len, texts)) >= 5}
    known = {w: i for i, w in enumerate(uses)}
    # Every other use leaves out the lexicon, so that unseen words are learned from their parts.
    features = [word_features(w, model.lexicon, model.numbers) for w in known]
    width = max(map(len, features))
    table = np.full((len(features), width), FEATURES)
    for i, f in enumerate(features):
        table[i, :len(f)] = f
    parts = table.copy()
    for i, f in enumerate(features):
        parts[i, len(f) - 1] = FEATURES
    half = SEQUENCE // 2
    pieces = [(label, np.array([known[w] for w in words[at:at + half]])) for label, words in enumerate(texts) for at in range(0, len(words) - half + 1, half)]
    if not pieces:
        return model
    of_piece, content = np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])
    weights, squares = np.zeros((FEATURES + 1, count)), np.full((FEATURES + 1, count), 1e-2)
    change, change_squares = np.zeros((count, count)), np.full((count, count), 1e-2)
    flat = np.ones(count) / count
    for _ in range(EPOCHS):
        order = random.permutation(len(pieces))
        # The second half of a sequence is another piece of the same language, or any piece.
        by_label = np.argsort(of_piece[order], kind="stable")
        following = np.empty_like(order)
        following[by_label] = np.roll(order[by_label], 1)
        other = random.random(len(order)) < 0.5
        following[other] = random.permutation(order)[other]
        for at in range(0, len(order), BATCH):
            a, b = order[at:at + BATCH], following[at:at + BATCH]
            words = np.concatenate([content[a], content[b]], axis=1)
            truth = np.eye(count)[np.repeat(np.stack([of_piece[a], of_piece[b]], axis=1), half, axis=1)]
            used = np.where(random.random(words.shape)[..., None] < 0.5, table[words], parts[words])
            score = weights[used].sum(axis=2)
            emit, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(change)
            forward, backward = np.empty_like(emit), np.empty_like(emit)
            x = _normal(flat * emit[:, 0])
            forward[:, 0] = x
            for t in range(1, SEQUENCE):
                x = forward[:, t] = _normal((x @ move) * emit[:, t])
            y = backward[:, -1] = np.ones_like(x)
            for t in range(SEQUENCE - 1, 0, -1):
                y = backward[:, t - 1] = _normal((y * emit[:, t]) @ move.T)
            wrong = (truth - _normal(forward * backward)) / len(a)
            step = np.zeros_like(weights)
            np.add.at(step, used.reshape(-1, width), np.repeat(wrong.reshape(-1, 1, count), width, axis=1))
            pairs = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            turn = (np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))) / len(a)
            squares += step ** 2
            weights += RATE * step / np.sqrt(squares)
            weights[FEATURES] = 0
            change_squares += turn ** 2
            change += RATE * turn / np.sqrt(change_squares)
    model.weights, model.change, model.begin = weights[:FEATURES], np.exp(change - change.max()), flat
    return model


def label_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row; only rows that are not held out are learned from."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", held_out.alias("held_out"), "lang", F.col("text").cast("binary").alias("text"))
    model = fit_language_model(training_sample(rows.where(~F.col("held_out"))))
    parts = spark.sparkContext.broadcast((model.labels, model.weights.astype(np.float32), model.change, model.begin, model.lexicon))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*parts.value)
        for block in text_blocks(batches, "text"):
            found = own.label_texts(text_bytes(block.column("text")))
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.select("doc_id", "held_out", "text").mapInArrow(label, schema)


def run_language_id(spark: SparkSession, data_dir: str, held_out_remainder: int = 2) -> DataFrame:
    """Language of all documents; a quarter of them, chosen by a checksum of the id, is held out from training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    return label_documents(read_table(spark, data_dir, "documents"), remainder == held_out_remainder)
