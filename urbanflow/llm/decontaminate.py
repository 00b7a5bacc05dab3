"""Finding benchmark items in training documents, copied with up to a fifth of their words edited.

Items are searched in pieces of at most ``PIECE_WORDS`` words, because random
walks over longer texts drift apart.  That loses nothing: if at most a share of
an item's words is edited, the same holds for one of its pieces at least.  A
document is searched with windows as long as each piece.  The CGK random walk
embeds windows and pieces so that a small edit distance becomes a small Hamming
distance: it reads a text word by word, and after each step a random
bit of the step and the word decides whether it moves on.  In each of several
repetitions, the words at a few sampled places of an embedded window are
looked up among those of the embedded pieces, and what agrees is a candidate.
As many repetitions are made as ``TARGET_RECALL`` needs.  Candidates are verified by the exact edit distance
between the whole item and any part of the text around the window.

Only windows that have some words in a row in common with a piece of their length are
embedded.  That loses nothing: k edits cut a piece of n words into at most
k + 1 runs, so one run of at least (n - k) / (k + 1) words is unchanged.

Words are compared without punctuation and with A-Z in lower case.  NULL and
empty texts match nothing, nor do items without words.  Rows that repeat an id
or have none are searched one by one, and extra columns are ignored.  Items are held in
memory in blocks of bounded size; every document is compared with all blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from urbanflow.llm.batches import filter_texts, text_blocks, text_bytes
from urbanflow.sources.tables import read_table

MAX_EDIT_SHARE = 0.2
TARGET_RECALL = 0.99
SAMPLED_PLACES = 3
ITEMS_PER_BLOCK = 20_000
PIECE_WORDS = 40
PAIRS_AT_ONCE = 20_000
# Cells (pairs times words of a region) of the exact comparison that are held at a time.
CELLS_AT_ONCE = 2_000_000
PUNCTUATION = b"".join(bytes([b]) for b in range(33, 127) if not chr(b).isalnum())
TO_SPACES = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes) -> list[bytes]:
    return text.lower().translate(TO_SPACES).split()


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position in ``keys``, position in the sorted ``table``) with equal values."""
    first, last = np.searchsorted(table, keys, "left"), np.searchsorted(table, keys, "right")
    count = last - first
    return np.repeat(np.arange(len(keys)), count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def row_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` ids."""
    count = max(len(ids) - size + 1, 0)
    result = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        result = (result ^ ids[i:i + count].astype(np.uint64)) * MIX
        result ^= result >> np.uint64(31)
    return result


def embed(tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, walk: np.ndarray, steps: int) -> np.ndarray:
    """CGK embedding of the texts ``tokens[start:start + length]``: the word read at each step, 0 after the end.

    ``walk`` has a random 64-bit number per word class; the step picks one bit of it by multiplication.
    """
    result = np.zeros((steps, len(starts)), dtype=np.int32)
    read = np.zeros(len(starts), dtype=np.int64)
    for step in range(steps):
        word = np.where(read < lengths, tokens[np.minimum(starts + read, len(tokens) - 1)], 0)
        result[step] = word
        read += ((walk[word & 0xFFFF] * np.uint64(2 * step + 1)) >> np.uint64(63)).astype(np.int64)
    return result


@dataclass
class Repetition:
    """One random walk with sampled places: embedded texts that agree there have the same key."""

    walk: np.ndarray
    places: np.ndarray

    @classmethod
    def draw(cls, random: np.random.Generator) -> Repetition:
        # Places are sampled where a walk over the text is still reading.
        return cls(random.integers(0, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1), random.random(SAMPLED_PLACES) * 1.8)

    def keys(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        embedded = embed(tokens, starts, lengths, self.walk, int(2 * lengths.max()))
        sampled = [embedded[(place * lengths).astype(np.int64), np.arange(len(starts))] for place in self.places]
        return row_hashes(np.stack([lengths, *sampled], axis=1).reshape(-1), SAMPLED_PLACES + 1)[::SAMPLED_PLACES + 1]


@cache
def repetitions(max_edit_share: float, target_recall: float = TARGET_RECALL, seed: int = 5) -> list[Repetition]:
    """As many repetitions as it takes to find this share of the longest pieces with the most edits allowed."""
    random = np.random.default_rng(seed)
    count, lengths = 1000, np.full(1000, PIECE_WORDS)
    pieces = random.integers(1, 1 << 30, (count, PIECE_WORDS))
    edited = np.argsort(random.random(pieces.shape), axis=1) < int(PIECE_WORDS * max_edit_share + 1e-9)
    copies, starts = np.where(edited, random.integers(1, 1 << 30, pieces.shape), pieces), np.arange(count) * PIECE_WORDS
    found, result = np.zeros(count, dtype=bool), []
    while found.mean() < target_recall:
        result.append(Repetition.draw(random))
        found |= result[-1].keys(pieces.reshape(-1), starts, lengths) == result[-1].keys(copies.reshape(-1), starts, lengths)
    return result


def part_edits(items: np.ndarray, lengths: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Least number of word edits between each item (a row, ``lengths`` words) and any part of its region (a row)."""
    columns = np.arange(regions.shape[1] + 1)
    costs = np.zeros((len(items), len(columns)), dtype=np.int64)
    result = lengths.copy()
    for i in range(items.shape[1]):
        change = costs[:, :-1] + (regions != items[:, i:i + 1])
        costs = costs + 1
        np.minimum(costs[:, 1:], change, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        ended = lengths == i + 1
        result[ended] = costs[ended].min(axis=1)
    return result


@dataclass
class ItemIndex:
    """The words of a block of items, their pieces, where the pieces' runs of each size occur, and each repetition's sorted keys."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray
    piece_lengths: np.ndarray
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    tables: list[tuple[Repetition, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, texts: list[bytes], max_edit_share: float) -> ItemIndex:
        vocabulary: dict[bytes, int] = {}
        ids = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words(t)] for t in texts]
        lengths = np.array([len(i) for i in ids], dtype=np.int64)
        allowed = lambda n: np.floor(n * max_edit_share + 1e-9).astype(np.int64)
        words = np.array([w for i in ids for w in i] + [0], dtype=np.int64)
        pieces, found = [], defaultdict(list)
        for item, own in enumerate(ids):
            count = -(-len(own) // PIECE_WORDS)
            for first, last in ((len(own) * i // count, len(own) * (i + 1) // count) for i in range(count)):
                edits = int(allowed(np.int64(last - first)))
                size = -(-(last - first - edits) // (edits + 1))
                found[size] += [(h, len(pieces), at) for at, h in enumerate(row_hashes(np.array(own[first:last]), size).tolist())]
                pieces.append((item, first, last - first))
        runs = {size: tuple(np.array(column, dtype=kind) for column, kind in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64)))
                for size, rows in found.items()}
        starts = np.cumsum(lengths) - lengths
        owners, offsets, sizes = np.array(pieces, dtype=np.int64).reshape(-1, 3).T
        tables = []
        for repetition in repetitions(max_edit_share) if pieces else []:
            keys = repetition.keys(words, starts[owners] + offsets, sizes)
            order = np.argsort(keys, kind="stable")
            tables.append((repetition, keys[order], order))
        return cls(vocabulary, words, starts, lengths, allowed(lengths), owners, offsets, sizes, runs, tables)

    def windows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and a place inside the document of all windows that share a run with a piece of their length."""
        found = []
        for size, (hashes, pieces, offsets) in self.runs.items():
            known = np.concatenate([[0], np.cumsum(ids > 0)])
            places = np.flatnonzero(known[size:] - known[:-size] == size) if len(ids) >= size else np.zeros(0, dtype=np.int64)
            here = row_hashes(ids, size)[places]
            at, entry = look_up(hashes, here)
            found.append((places[at] - offsets[entry], self.piece_lengths[pieces[entry]], places[at]))
        if not found:
            return (np.zeros(0, dtype=np.int64),) * 3
        start, length, place = (np.concatenate(c) for c in zip(*found))
        _, once = np.unique(start * (PIECE_WORDS + 1) + length, return_index=True)
        return start[once], length[once], place[once]

    def candidates(self, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and pieces that agree at all sampled places of one repetition at least."""
        pairs = np.zeros(0, dtype=np.int64)
        for at in range(0, len(start), PAIRS_AT_ONCE):
            found = [pairs]
            for repetition, keys, pieces in self.tables:
                window, entry = look_up(keys, repetition.keys(ids, start[at:at + PAIRS_AT_ONCE], length[at:at + PAIRS_AT_ONCE]))
                found.append((window + at) * len(pieces) + pieces[entry])
            pairs = np.unique(np.concatenate(found))
        return np.divmod(pairs, max(len(self.piece_items), 1))

    def matches(self, documents: list[bytes]) -> list[tuple[int, int, int]]:
        """(document, item, edits) for every item found in a document."""
        margin = int((self.lengths + self.edits).max(initial=0)) + 1
        pad, ids, begins, filled = np.zeros(margin, dtype=np.int64), [], [], 0
        number = self.vocabulary.get
        for text in documents:
            own = np.array([number(w, 0) for w in plain_words(text)], dtype=np.int64)
            ids += [pad, own]
            begins.append(filled + margin)
            filled += margin + len(own)
        ids = np.concatenate([*ids, pad])
        start, length, place = self.windows(ids)
        window, piece = self.candidates(ids, start, length)
        item = self.piece_items[piece]
        start, place = start[window] - self.piece_offsets[piece], place[window]
        # Several pieces can lead to the same place of an item; pairs of similar length are compared together.
        _, once = np.unique(np.stack([self.lengths[item], item, start]), axis=1, return_index=True)
        starts, items, places = start[once], item[once], place[once]
        best: dict[tuple[int, int], int] = {}
        at = 0
        while at < len(starts):
            widths = (self.lengths + 2 * self.edits)[items[at:at + PAIRS_AT_ONCE]]
            count = max(int(np.searchsorted(widths * np.arange(1, len(widths) + 1), CELLS_AT_ONCE, "right")), 1)
            start, item, place = (x[at:at + count] for x in (starts, items, places))
            at += count
            length, edits = self.lengths[item], self.edits[item]
            span = np.arange(length.max())
            texts = np.where(span < length[:, None], self.words[np.minimum(self.starts[item][:, None] + span, len(self.words) - 1)], -1)
            around = start[:, None] - edits[:, None] + np.arange((length + 2 * edits).max())
            regions = np.where((around >= 0) & (around < len(ids)), ids[np.clip(around, 0, len(ids) - 1)], 0)
            needed = part_edits(texts, length, regions)
            document = np.searchsorted(begins, place, "right") - 1
            for d, i, n in zip(*(x[needed <= edits].tolist() for x in (document, item, needed))):
                best[d, i] = min(n, best.get((d, i), n))
        return [(d, i, n) for (d, i), n in best.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[list]:
    """The benchmark's items (item_id, text as binary) in lists of bounded length, at least one."""
    numbered = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    total = numbered.count()
    if total <= ITEMS_PER_BLOCK:
        yield numbered.collect()
        return
    block = F.floor((F.row_number().over(Window.orderBy("item_id", "text")) - 1) / ITEMS_PER_BLOCK)
    numbered = numbered.withColumn("block", block)
    for b in range(-(-total // ITEMS_PER_BLOCK)):
        yield numbered.where(F.col("block") == b).drop("block").collect()


def find_items(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """One row (doc_id, item_id, edits, similarity) per benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.
    ``similarity`` is one minus the edited share of the item's words.
    """
    spark = docs.sparkSession
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           T.StructField("edits", T.LongType()), T.StructField("similarity", T.DoubleType())])
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def search(items: list) -> DataFrame:
        held = spark.sparkContext.broadcast(([r["item_id"] for r in items], [bytes(r["text"] or b"") for r in items]))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = held.value
            index = ItemIndex.build(item_texts, max_edit_share)
            for block in text_blocks(batches, "text"):
                ids, found = block.column("doc_id").to_pylist(), index.matches(text_bytes(block.column("text")))
                yield pa.record_batch([
                    pa.array([ids[d] for d, _, _ in found], block.schema.field("doc_id").type),
                    pa.array([item_ids[i] for _, i, _ in found], pa_item),
                    pa.array([n for _, _, n in found], pa.int64()),
                    pa.array([1 - n / int(index.lengths[i]) for _, i, n in found], pa.float64())], schema.names)

        return texts.mapInArrow(find, schema)

    pa_item = to_arrow_type(schema["item_id"].dataType)
    return reduce(DataFrame.unionAll, map(search, item_blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""

    def without(rest: DataFrame, items: list) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast([bytes(r["text"] or b"") for r in items])

        def prepare() -> Callable[[list[bytes]], list[bool]]:
            index = ItemIndex.build(held.value, max_edit_share)

            def clean(texts: list[bytes]) -> list[bool]:
                found = {d for d, _, _ in index.matches(texts)}
                return [i not in found for i in range(len(texts))]

            return clean

        return filter_texts(rest, prepare)

    return reduce(without, item_blocks(benchmark), docs)


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
