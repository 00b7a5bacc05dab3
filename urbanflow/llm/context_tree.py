"""Scoring texts with context-tree weighting over bytes.

A text's probability is the product over its bytes, and a last end mark, of
their probability after the bytes before them.  A byte is decomposed into
eight binary decisions.  For each decision, every context of up to ``DEPTH``
bytes has a Krichevsky-Trofimov estimate from the training texts, and the
estimates of all depths are mixed with the weights of context-tree weighting:
a context's own estimate against the product of what its longer contexts
achieve.

The tree has every context of the training texts and grows with them, so it
is spread over the tasks: all contexts with the same last ``TAIL`` bytes form
a branch that one task weighs.  Only the contexts shorter than that, whose
number is bounded, come together in one place.  The result is a table of
grams, a context of ``DEPTH`` bytes with its next byte, and their
probabilities.  It also has the grams that only occur in texts outside the
training.  Scoring a text adds up the entries of its grams: every task holds
the most frequent ones, and the others are joined.

A unigram model of words (A-Z in lower case, split at ASCII white space, with
one end token per text, add-one smoothed) gives a base score to compare with.

A NULL or empty text has only its end.  Rows that repeat an id are scored one
by one.  Without training texts every byte has probability 1/256.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import cut_lineage, text_blocks, text_bytes
from urbanflow.session import scratch_path
from urbanflow.sources.tables import read_table

DEPTH = 6
# Contexts that agree in this many last bytes are weighed by one task.
TAIL = 3
# UTF-8 never holds this byte.  It ends a text, and fills the context before its first byte.
END = b"\xff"
COUNTED_AT_ONCE = 3_000_000
# Grams whose probabilities every task holds (about 24 bytes each); those of all others are joined.
COMMON_GRAMS = 1 << 22
COMMON_WORDS = 1 << 16
SEGMENT = 1024


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row, each with a context of end marks before it and one after; starts and ends of what is coded."""
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes + DEPTH)
    return np.frombuffer(b"".join(END * DEPTH + t + END for t in texts), dtype=np.uint8), ends - sizes, ends


def sum_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all texts in a row and where each text's begin; a gram is one number whose lowest byte is the next one."""
    data, starts, ends = padded(texts)
    # Eight bytes from every place on, read as one number, of which the first DEPTH + 1 count.
    windows = np.ndarray(max(len(data) - DEPTH, 0), ">u8", data.tobytes() + END * 8, strides=(1,))
    grams = (windows.astype(np.uint64) >> np.uint64(56 - 8 * DEPTH)).view(np.int64)
    coded = np.zeros(len(data) + 1, dtype=np.int8)
    coded[starts] += 1
    coded[ends] -= 1
    return grams[np.cumsum(coded[:-1], dtype=np.int8)[DEPTH:] > 0], np.cumsum(ends - starts) - (ends - starts)


def count_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each gram of the texts and its count."""
    return sum_by_key(text_grams(texts)[0])


def gram_counts(texts: DataFrame) -> DataFrame:
    """gram and n, the count in training texts, for the grams of all rows (held_out, text); a gram can have several rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, numbers = [], []
        for block in text_blocks(batches, "text"):
            for held_out in (False, True):
                found = count_grams(text_bytes(block.column("text").filter(pc.equal(block.column("held_out"), held_out))))
                grams.append(found[0])
                numbers.append(found[1] * (not held_out))
            if sum(map(len, grams)) > COUNTED_AT_ONCE:
                merged = sum_by_key(np.concatenate(grams), np.concatenate(numbers))
                grams, numbers = [merged[0]], [merged[1]]
                if len(merged[0]) > COUNTED_AT_ONCE * 2 // 3:
                    yield pa.record_batch([*merged], ["gram", "n"])
                    grams, numbers = [], []
        if grams:
            yield pa.record_batch([*sum_by_key(np.concatenate(grams), np.concatenate(numbers))], ["gram", "n"])

    return texts.mapInArrow(count, "gram long, n long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers (Stirling's series from x + 8 on)."""
    shifted = x + 8.0
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + 1 / (12 * shifted) - 1 / (360 * shifted ** 3)
    product = np.ones_like(shifted)
    for i in range(8):
        product *= x + i
    return series - np.log(product)


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys differs from the one before it."""
    return np.concatenate([np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1]])


def kt_log_counts(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """``kt_log`` for whole numbers, most of which are small."""
    limit = 1 << 12
    half, whole = small_log_gammas(limit)
    total = zeros + ones
    result = half.take(zeros, mode="clip") + half.take(ones, mode="clip") - math.log(math.pi) - whole.take(total, mode="clip")
    large = np.flatnonzero(total >= limit)
    result[large] = kt_log(zeros[large], ones[large])
    return result


@cache
def small_log_gammas(limit: int) -> tuple[np.ndarray, np.ndarray]:
    """log_gamma of n + 0.5 and of n + 1 for all n below ``limit``."""
    return log_gamma(np.arange(limit) + 0.5), log_gamma(np.arange(limit) + 1.0)


@dataclass
class Decisions:
    """Binary decisions after contexts of one length, sorted by ``keys``.

    A key has the node in the tree over the next byte's bits, then the
    context from its last byte to its first, so that cutting the lowest byte
    gives the key of the next shorter context.  ``longer`` is the log weighted
    probability of all longer contexts, None if there are none.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray | None = None

    def __post_init__(self):
        single = kt_log_counts(self.zeros, self.ones)
        self.estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        if self.longer is None:
            self.weighted, self.stop = single, np.ones(len(single))
        else:
            self.weighted = np.logaddexp(single, self.longer) - math.log(2)
            self.stop = np.exp(single - math.log(2) - self.weighted)

    def shorter(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, zeros, ones and log weighted probability of these decisions, summed for contexts one byte shorter."""
        keys = self.keys >> 8
        first = np.flatnonzero(group_starts(keys))
        return keys[first], *[np.add.reduceat(x, first) if len(first) else x for x in (self.zeros, self.ones, self.weighted)]

    def levels(self, count: int) -> list[Decisions]:
        """These decisions and those after contexts up to ``count`` bytes shorter, the shortest first."""
        levels = [self]
        for _ in range(count):
            levels.insert(0, Decisions(*levels[0].shorter()))
        return levels


def mix(levels: list[Decisions], mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of a one from the estimates of all levels, and the weight left for longer contexts.

    ``mixed`` and ``left`` have these for the contexts before the first level, one entry for each of its decisions.
    """
    for i, level in enumerate(levels):
        if i:
            parent = np.cumsum(group_starts(level.keys >> 8)) - 1
            mixed, left = mixed[parent], left[parent]
        mixed, left = mixed + left * level.stop * level.estimate, left * (1 - level.stop)
    return mixed, left


def branch_decisions(grams: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[Decisions]]]:
    """For each bit of the next byte: its value in every gram, the gram's place among the longest contexts, and all levels down from ``TAIL``."""
    context = ((grams >> 8).astype(np.uint64).byteswap() >> np.uint64(64 - 8 * DEPTH)).astype(np.int64)
    for bit in range(8):
        keys = (((1 << bit) | ((grams & 255) >> (8 - bit))) << 8 * DEPTH) | context
        order = np.argsort(keys)
        starts = group_starts(keys[order])
        place = np.empty(len(keys), dtype=np.int64)
        place[order] = np.cumsum(starts) - 1
        one, first = (grams >> (7 - bit)) & 1, np.flatnonzero(starts)
        ones, total = (np.add.reduceat(x[order], first) for x in (counts * one, counts))
        yield one, place, Decisions(keys[order][first], total - ones, ones).levels(DEPTH - TAIL)


def read_grams(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All grams of a task with their total counts."""
    grams, numbers, held = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 0
    for batch in batches:
        grams.append(batch.column("gram").to_numpy())
        numbers.append(batch.column("n").to_numpy())
        held += len(batch)
        if held > max(COUNTED_AT_ONCE, 2 * len(grams[0])):
            merged = sum_by_key(np.concatenate(grams), np.concatenate(numbers))
            grams, numbers, held = [merged[0]], [merged[1]], len(merged[0])
    return sum_by_key(np.concatenate(grams), np.concatenate(numbers))


def gram_chances(texts: DataFrame) -> DataFrame:
    """gram, n (its count in training texts) and log10 (of its next byte's probability) for the grams of all rows (held_out, text)."""
    spark = texts.sparkSession
    tail = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * TAIL) - 1))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = read_grams(batches)
        if not len(grams):
            return
        yield pa.record_batch([grams, counts, *[pa.nulls(len(grams), t) for t in [pa.int64()] * 3 + [pa.float64()]]], names)
        for _, _, levels in branch_decisions(grams, counts):
            sums = levels[0].shorter()
            yield pa.record_batch([pa.nulls(len(sums[0]), pa.int64())] * 2 + [pa.array(x) for x in sums], names)

    names = ["gram", "n", "key", "zeros", "ones", "longer"]
    path = scratch_path(spark, "context-branches")
    gram_counts(texts).repartition(tail).mapInArrow(weigh, "gram long, n long, key long, zeros long, ones long, longer double").write.parquet(path)
    branches = spark.read.parquet(path)
    # At most 255 decisions after each context of TAIL - 1 bytes, whatever the size of the texts.
    roots = branches.where(F.col("key").isNotNull()).groupBy("key").agg(*[F.sum(c).alias(c) for c in names[3:]]).orderBy("key").toArrow()
    top = Decisions(*[roots.column(c).to_numpy() for c in names[2:]]).levels(TAIL - 1)
    shortest = len(top[0].keys)
    above = spark.sparkContext.broadcast((top[-1].keys, *mix(top, np.zeros(shortest), np.ones(shortest))))

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = read_grams(batches)
        if not len(grams):
            return
        keys, mixed, left = above.value
        log10 = np.zeros(len(grams))
        for one, place, levels in branch_decisions(grams, counts):
            at = np.searchsorted(keys, levels[0].keys >> 8)
            chance = np.clip(mix(levels, mixed[at], left[at])[0], 1e-12, 1 - 1e-12)[place]
            log10 += np.log10(np.where(one == 1, chance, 1 - chance))
        yield pa.record_batch([grams, counts, log10.astype(np.float32)], ["gram", "n", "log10"])

    path = scratch_path(spark, "gram-chances")
    (branches.where(F.col("gram").isNotNull()).select("gram", "n").repartition(tail)
     .mapInArrow(finish, "gram long, n long, log10 float").write.parquet(path))
    return spark.read.parquet(path)


def frequent_grams(chances: DataFrame, most: int) -> Column:
    """Whether a gram is among the most frequent ones, of which there are at most ``most``."""
    size = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for r in chances.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred sizes
        held += r["count"]
        if held > most:
            break
        least = r["size"]
    return F.coalesce((F.col("n") > 0) & (size >= F.lit(least)), F.lit(False))


class GramTable:
    """Finds the log10 of many grams at once.

    In a table of hashed places the most frequent gram gets each place; the
    others go to a further table.  The first one is small enough for the
    processor's cache.  The tables are made at the first search, so that a
    broadcast sends the grams alone and each worker makes them once.
    """

    FIRST_BITS = 17

    def __init__(self, grams: np.ndarray, log10: np.ndarray):
        """``grams`` in ascending order of their frequency."""
        self.given = grams, log10

    @cached_property
    def tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        (grams, log10), self.given = self.given, None
        tables, bits = [], self.FIRST_BITS
        while len(grams) or not tables:
            place = self._places(grams, len(tables), bits)
            keys, values = np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=np.float32)
            keys[place], values[place] = grams, log10  # the last of equal places stays
            tables.append((bits, keys, values))
            other = keys[place] != grams
            grams, log10 = grams[other], log10[other]
            bits = max(len(grams), 1).bit_length()
        return tables

    @staticmethod
    def _places(grams: np.ndarray, table: int, bits: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * table + 1)) & 0xFFFFFFFFFFFFFFFF)
        return ((grams.view(np.uint64) * factor) >> np.uint64(64 - bits)).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of every gram, 0 where it is not in the tables, and the places of those."""
        found, missing = np.zeros(len(grams), dtype=np.float32), [np.zeros(0, dtype=np.int64)]
        for start in range(0, len(grams), 1 << 15):
            part, wanted = found[start:start + (1 << 15)], grams[start:start + (1 << 15)]
            at = None
            for i, (bits, keys, values) in enumerate(self.tables):
                place = self._places(wanted, i, bits)
                known = keys.take(place) == wanted
                if at is None:
                    np.multiply(values.take(place), known, out=part)
                    at = np.flatnonzero(~known)
                    wanted = wanted[at]
                else:
                    part[at[known]] = values.take(place[known])
                    at, wanted = at[~known], wanted[~known]
                if not len(at):
                    break
            missing.append(at + start)
        return found, np.concatenate(missing)


@dataclass
class ByteModel:
    """The same model for training texts whose contexts fit in memory, to score texts one after another without Spark.

    ``log10`` has the log probability of each next byte after each context, ``follow`` the context that it leads to.
    """

    log10: np.ndarray
    follow: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray) -> ByteModel:
        contexts = np.union1d(grams >> 8, [0])  # sorted by depth, then bytes; the empty context is always there
        own = contexts & ((1 << 48) - 1)
        depths = contexts >> 48
        levels = [np.flatnonzero(depths == d) for d in range(DEPTH + 1)]
        find = lambda wanted: np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
        parent = np.zeros(len(contexts), dtype=np.int64)
        for d in range(1, DEPTH + 1):
            parent[levels[d]] = find(((d - 1) << 48) | (own[levels[d]] & ((1 << 8 * (d - 1)) - 1)))
        # Entry k < 256 is for the decision at node k of the tree over the next byte's bits, entry 256 + b for byte b.
        tree = np.zeros((512, len(contexts)), dtype=np.float32)
        tree[256 + (grams & 255), np.searchsorted(contexts, grams >> 8)] = counts
        for node in range(255, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        tree[1] = 0
        for node in range(1, 256):
            cls._decide(tree, node, levels, parent)
        follow = np.zeros((len(contexts), 256), dtype=np.int32)
        for d in range(DEPTH + 1):
            follow[levels[d]] = follow[parent[levels[d]]]
            if d < DEPTH:
                longer = levels[d + 1]
                shorter = (d << 48) | (own[longer] >> 8)
                at = find(shorter)
                known = contexts[at] == shorter
                follow[at[known], own[longer[known]] & 255] = longer[known]
        return cls(np.ascontiguousarray(tree[256:].T), follow)

    @staticmethod
    def _decide(tree: np.ndarray, node: int, levels: list[np.ndarray], parent: np.ndarray) -> None:
        """Mix the estimates of one binary decision for all contexts; counts below ``node`` become log probabilities."""
        zeros, ones = tree[2 * node].astype(np.float64), tree[2 * node + 1].astype(np.float64)
        # What is counted at a context but at none of its kept longer contexts.
        rest_zeros, rest_ones = zeros.copy(), ones.copy()
        np.subtract.at(rest_zeros, parent[len(levels[0]):], zeros[len(levels[0]):])
        np.subtract.at(rest_ones, parent[len(levels[0]):], ones[len(levels[0]):])
        np.maximum(rest_zeros, 0, out=rest_zeros)
        np.maximum(rest_ones, 0, out=rest_ones)
        single, longer = kt_log(zeros, ones), kt_log(rest_zeros, rest_ones)
        weighted = single.copy()
        for d in range(DEPTH, -1, -1):
            level = levels[d]
            if d < DEPTH:
                weighted[level] = np.logaddexp(single[level], longer[level]) - math.log(2)
            if d:
                np.add.at(longer, parent[level], weighted[level])
        stop = np.exp(single - math.log(2) - weighted)
        stop[levels[DEPTH]] = 1.0
        estimate = (ones + 0.5) / (zeros + ones + 1)
        mixed, left = stop * estimate, 1 - stop
        for d in range(1, DEPTH + 1):
            level = levels[d]
            mixed[level] = mixed[parent[level]] + left[parent[level]] * mixed[level]
            left[level] *= left[parent[level]]
        one = np.clip(mixed + left * (rest_ones + 0.5) / (rest_zeros + rest_ones + 1), 1e-12, 1 - 1e-12)
        tree[2 * node], tree[2 * node + 1] = tree[node] + np.log10(1 - one), tree[node] + np.log10(one)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text.  Segments of all texts are walked side by side, each after a run-up of DEPTH bytes."""
        data, starts, ends = padded(texts)
        count = -(-len(data) // SEGMENT)
        filled = np.full(DEPTH + count * SEGMENT, END[0], dtype=np.uint8)
        filled[DEPTH:DEPTH + len(data)] = data
        columns = np.lib.stride_tricks.sliding_window_view(filled, SEGMENT + DEPTH)[::SEGMENT].T
        context, costs = np.zeros(count, dtype=np.int64), np.zeros((SEGMENT, count), dtype=np.float32)
        log10, follow = self.log10.reshape(-1), self.follow.reshape(-1)
        for step in range(SEGMENT + DEPTH):
            at = (context << 8) + columns[step]
            if step >= DEPTH:
                costs[step - DEPTH] = log10.take(at)
            context = follow.take(at).astype(np.int64)
        upto = np.concatenate([[0.0], np.cumsum(costs.T.reshape(-1), dtype=np.float64)])
        return upto[ends] - upto[starts]


def text_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """word and n over all texts; the empty word counts the texts' ends."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: Counter = Counter()
        for block in text_blocks(batches, "text"):
            for text in text_bytes(block.column("text")):
                counter.update(text_words(text))
            counter[b""] += len(block)
            if len(counter) > 1_000_000:
                yield pa.record_batch([pa.array(counter.keys(), pa.binary()), pa.array(counter.values(), pa.int64())], ["word", "n"])
                counter.clear()
        yield pa.record_batch([pa.array(counter.keys(), pa.binary()), pa.array(counter.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all rows of ``docs`` (doc_id, text) by models of those for which ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (both log10 probabilities).
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    training = texts.where(~F.col("held_out")).select("text")
    chances = gram_chances(texts.select(F.coalesce("held_out", F.lit(True)).alias("held_out"), "text"))
    frequent = frequent_grams(chances, COMMON_GRAMS)
    held = chances.where(frequent).toArrow()
    order = np.argsort(held.column("n").to_numpy())
    tables = spark.sparkContext.broadcast(GramTable(*[held.column(c).to_numpy()[order] for c in ("gram", "log10")]))
    words = cut_lineage(word_counts(training))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The most frequent words are in most documents: every task holds their counts, and only rare words are joined.
    common = spark.sparkContext.broadcast({bytes(r["word"]): r["n"] for r in words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()})

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = common.value, tables.value
        for block in text_blocks(batches, "text"):
            contents = text_bytes(block.column("text"))
            found = []
            for text in contents:
                counter = Counter(text_words(text))
                counter[b""] = 1
                seen = [(n, known[w]) for w, n in counter.items() if w in known]
                rare = [(w, n) for w, n in counter.items() if w not in known]
                found.append((counter.total(), sum(n for n, _ in seen), sum(n * math.log10(c + 1) for n, c in seen), [w for w, _ in rare], [n for _, n in rare]))
            grams, starts = text_grams(contents)
            log10, missing = table.find(grams)
            sums = np.add.reduceat(log10, starts, dtype=np.float64)
            unknown = pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, np.append(starts, len(grams))), pa.int32()), pa.array(grams[missing]))
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())))]
            yield pa.record_batch([block.column("row"), block.column("doc_id"), block.column("held_out"), pa.array(sums), unknown, *columns], names)

    names = ["row", "doc_id", "held_out", "common_log10", "grams", "n_tokens", "n_common", "common_sum", "rare", "rare_n"]
    types = [T.LongType(), docs.schema["doc_id"].dataType, T.BooleanType(), T.DoubleType(), T.ArrayType(T.LongType()), T.LongType(), T.LongType(), T.DoubleType(),
             T.ArrayType(T.BinaryType()), T.ArrayType(T.LongType())]
    path = scratch_path(spark, "text-scores")
    (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
     .mapInArrow(score, T.StructType([T.StructField(n, t) for n, t in zip(names, types)])).write.parquet(path))
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("entry")).select("row", F.col("entry.rare").alias("word"), F.col("entry.rare_n").alias("times"))
    joined = (rare.join(words, "word").groupBy("row")
              .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_sum")))
    further = (scored.select("row", F.explode("grams").alias("gram")).join(chances.where(~frequent).select("gram", "log10"), "gram")
               .groupBy("row").agg(F.sum("log10").alias("rare_log10")))
    none = F.lit(0)
    return scored.drop("rare", "rare_n", "grams").join(joined, "row", "left").join(further, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", none)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_sum") + F.coalesce("rare_sum", none) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("common_log10") + F.coalesce("rare_log10", none)).alias("score"))


def run_text_scores(spark: SparkSession, data_dir: str, held_out_remainder: int = 2) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by a checksum of the id, is held out from training."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_documents(read_table(spark, data_dir, "documents"), remainder == held_out_remainder)
