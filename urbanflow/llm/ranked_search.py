"""Exact top documents for lexical queries, with buckets of impact vectors ordered by length.

A document's impact on a term grows with the term's count in it and falls with
the document's length; a term weighs more the fewer documents hold it.  A
document is the vector of its weighted impacts on the queries' terms, a query
the vector of ones on its own terms, and the score is their product.

One pass turns texts into vectors, written to the shared scratch folder; the
corpus statistics and the search read those.  Every task sorts its vectors by
length and goes through them in buckets, longest first.  For a query whose k
best documents so far all score higher than a bucket can reach by the
Cauchy-Schwarz inequality, the bucket is skipped.  In other buckets, documents
are added up over the query's heaviest terms, and the rest is bounded by the
bucket's largest values on the remaining ones; only documents that may still
enter the k best are scored in full, in whole numbers.  The tasks' best are then
ranked together, so the result is that of scoring every document.

A NULL text has no terms and is never found.  Every query row is a query of its
own, also if ids repeat or are NULL; one without a known term finds nothing.
Document ids may repeat; of equal scores the smallest id comes first, NULL
last.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import text_blocks, text_bytes
from urbanflow.llm.decontaminate import item_blocks
from urbanflow.session import scratch_path
from urbanflow.sources.tables import read_table

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Vector entries that a task searches at a time, and the sizes of its first and largest buckets in documents.
BLOCK_ENTRIES = 2_000_000
FIRST_BUCKET, LARGEST_BUCKET = 64, 1024

# The terms whose largest values add up to at most this share of the score to beat are bounded, not added up.
BOUNDED_SHARE = 0.3


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], path: str) -> DataFrame:
    """Per document its number of terms and how often it holds each term of the vocabulary, written to ``path``."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = held.value.get, len(held.value) + 1
        for block in text_blocks(batches, "text"):
            terms = [terms_of(t) for t in text_bytes(block.column("text"))]
            lengths = np.array(list(map(len, terms)))
            numbers = np.fromiter((number(t, size - 1) for ts in terms for t in ts), np.int64, lengths.sum())
            entries, counts = np.unique(np.repeat(np.arange(len(terms)), lengths) * size + numbers, return_counts=True)
            known = entries % size < size - 1
            entries, counts = entries[known], counts[known]
            ends = pa.array(np.searchsorted(entries, np.arange(len(terms) + 1) * size), pa.int32())
            yield pa.record_batch([block.column(0), pa.array(lengths, pa.int64()),
                                   pa.ListArray.from_arrays(ends, pa.array(entries % size, pa.int32())),
                                   pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], names)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType()))])
    names = schema.names
    docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


class Bucket:
    """Documents of similar length: their impacts by document and by term."""

    def __init__(self, ids: list, starts: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray):
        sizes = ends - starts
        self.ids, self.ends = ids, np.cumsum(sizes)
        places = np.repeat(starts - self.ends + sizes, sizes) + np.arange(sizes.sum())
        self.terms, self.impacts = terms[places], impacts[places]
        order = np.argsort(self.terms, kind="stable")
        self.documents = np.repeat(np.arange(len(ids)), sizes)[order]
        self.values = (self.impacts * weights[self.terms])[order]
        self.places = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.largest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.largest, self.terms[order], self.values)

    def candidates(self, terms: np.ndarray, to_beat: int) -> np.ndarray:
        """Documents that may score ``to_beat`` or more on ``terms``, given heaviest first."""
        rest = np.append(np.cumsum(self.largest[terms][::-1])[::-1], 0)
        if not rest[0] or rest[0] < to_beat:
            return np.zeros(0, np.int64)
        added = int(np.argmax(rest <= BOUNDED_SHARE * to_beat))
        scores = np.zeros(len(self.ids), np.int64)
        for t in terms[:added]:
            a, b = self.places[t], self.places[t + 1]
            scores[self.documents[a:b]] += self.values[a:b]
        return np.flatnonzero(scores + rest[added] >= max(to_beat, 1))

    def score(self, document: int, weights: np.ndarray) -> int:
        part = slice(self.ends[document - 1] if document else 0, self.ends[document])
        return int(weights[self.terms[part]] @ self.impacts[part])


class TopDocuments:
    """The best ``k`` documents of every query among the blocks of vectors seen."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.queries = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
        self.best: list[list[tuple]] = [[] for _ in queries]

    def add(self, ids: list, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        squares = np.append(0, np.cumsum((impacts * self.weights[terms]).astype(float) ** 2))
        lengths = np.sqrt(np.maximum(squares[ends[1:]] - squares[ends[:-1]], 0)) + 1e-7 * np.sqrt(squares[-1])
        order, first, size = np.argsort(-lengths), 0, FIRST_BUCKET
        while first < len(order):
            part = order[first:first + size]
            self._search(Bucket([ids[i] for i in part], ends[part], ends[part + 1], terms, impacts, self.weights), lengths[part[0]])
            first, size = first + size, min(2 * size, LARGEST_BUCKET)

    def _search(self, bucket: Bucket, length: float) -> None:
        own = np.zeros_like(self.weights)
        for terms, best in zip(self.queries, self.best):
            to_beat = -best[-1][0] if len(best) == self.k else 0
            if math.sqrt(len(terms)) * length < to_beat:
                continue
            own[terms] = self.weights[terms]
            scored = ((bucket.score(d, own), bucket.ids[d]) for d in bucket.candidates(terms, to_beat).tolist())
            found = [(-score, i is None, i) for score, i in scored if score > 0 and score >= to_beat]
            own[terms] = 0
            if found:
                best[:] = sorted(best + found, key=lambda r: r if not r[1] else r[:2])[:self.k]


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """One row (item_id, rank, doc_id, score) for each of a query's ``k`` best documents, those above 0 only.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Queries are
    handled in blocks of bounded size, each in one pass over the documents.
    """
    return reduce(DataFrame.unionAll, (_search_block(docs, queries, items, k) for items in item_blocks(queries)))


def _search_block(docs: DataFrame, queries: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    numbered = [np.array(sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(bytes(r["text"] or b""))}), np.int64)
                for r in items]
    vectors = term_vectors(docs, vocabulary, scratch_path(spark, "term-vectors"))
    held = vectors.agg(F.count_if(F.col("length") > 0).alias("n"), F.sum("length").alias("length")).first()
    n, length = held["n"], held["length"] or 1
    found_in = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the queries
        found_in[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in found_in.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((numbered, weights))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = TopDocuments(*shared.value, k)
        for table in vector_blocks(batches):
            lengths = 50 + 50 * table["length"].to_numpy() * n // length
            ends = np.append(0, np.cumsum(pc.list_value_length(table["terms"]).to_numpy()))
            terms, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(lengths, np.diff(ends)))
            top.add(table["doc_id"].to_pylist(), ends, terms, impacts)
        rows = [(i, doc_id, -score) for i, ranked in enumerate(top.best) for score, _, doc_id in ranked]
        if rows:
            item, doc_id, score = zip(*rows)
            yield pa.record_batch([pa.array(item, pa.int64()), pa.array(doc_id, table.schema.field("doc_id").type), pa.array(score, pa.int64())],
                                  ["item", "doc_id", "score"])

    schema = T.StructType([T.StructField("item", T.LongType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)],
                                T.StructType([T.StructField("item", T.LongType()), queries.schema["item_id"]]))
    return (vectors.mapInArrow(best, schema).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def vector_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The Arrow batches joined to tables with about ``BLOCK_ENTRIES`` vector entries."""
    waiting, entries = [], 0
    for batch in batches:
        waiting.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= BLOCK_ENTRIES:
            yield pa.Table.from_batches(waiting)
            waiting, entries = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
