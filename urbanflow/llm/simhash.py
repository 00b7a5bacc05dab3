"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a text's word shingles in 64 bits: a bit is set if it
is set in over half of the shingles' hashes.  Documents whose fingerprints
differ in at most ``MAX_BITS`` bits are linked, and linked documents form
groups.

To find the links, the distances of each distinct fingerprint to a set of
reference fingerprints (pivots) are computed once.  Two fingerprints at
distance d differ by at most d in each of these coordinates, so a pair with a
larger difference is discarded without being compared; the surviving pairs
are verified bit by bit.  Pairs are formed only among fingerprints that agree
in six of their eight bytes, as any two within two bits do.  The members of such a
bucket differ in two bytes alone, so it stays small however many texts there are.
All joins sort and merge: Spark underestimates tables of buckets, and broadcasting
one would gather it on the driver.

A text without words has fingerprint zero and is linked like any other.  NULL
texts count as empty, and a NULL document id never names a group that also
has ids.  Extra columns are ignored; rows that repeat an id are documents of
their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import cut_lineage, text_blocks, text_bytes
from urbanflow.llm.components import connected_components
from urbanflow.session import scratch_path
from urbanflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS = [Random(2024 + i).getrandbits(64) - (1 << 63) for i in range(16)]
# Every choice of two bytes, as the 64-bit number in which all others are set.
SIX_BYTES = [~(0xFF << 8 * i | 0xFF << 8 * j) for i, j in combinations(range(8), 2)]
# For each byte value, its bits spread over the eight bytes of an integer, so that one addition counts eight bits.
SPREAD_BITS = sum(((np.arange(256, dtype=np.uint64) >> np.uint64(k)) & np.uint64(1)) << np.uint64(8 * k) for k in range(8))


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 (seed 42) of the text's word shingles, A-Z in lower case; a shorter text is one shingle."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return []
    return [xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(min(size, len(words)))))]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list of hashes the 64-bit number of the bits that over half of them have."""
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    result = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        flat = np.fromiter((x for h in hashes for x in h), dtype=np.uint64, count=sizes.sum())
        sizes = sizes[filled]
        starts = np.cumsum(sizes) - sizes
        # A byte counts to 255, so longer lists are added up in pieces.
        pieces = np.concatenate([np.arange(a, a + n, 255) for a, n in zip(starts, sizes)])
        counts = np.add.reduceat(SPREAD_BITS[flat.view(np.uint8).reshape(-1, 8)], pieces, axis=0).view(np.uint8).reshape(-1, 64)
        per_list = -(-sizes // 255)
        votes = np.add.reduceat(counts.astype(np.int64), np.cumsum(per_list) - per_list, axis=0)
        ahead = (2 * votes > sizes[:, None]).astype(np.uint64)
        result[filled] = (ahead << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return result


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (a 64-bit integer) of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            bits = majority_bits([shingle_hashes(t, size) for t in text_bytes(block.column("text"))])
            yield pa.record_batch({"doc_id": block.column("doc_id"), "fingerprint": pa.array(bits.view(np.int64))})

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(compute, schema)


def signed(number: int) -> int:
    """The 64 lowest bits as a signed integer."""
    return (number + (1 << 63)) % (1 << 64) - (1 << 63)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """All pairs (a, b) of fingerprints within two bits of each other; ``distinct`` has each fingerprint once."""
    fp = F.col("fingerprint")
    keyed = distinct.select(fp, F.posexplode(F.array(*[fp.bitwiseAND(F.lit(signed(m))) for m in SIX_BYTES])).alias("bytes", "bucket"))
    shared = keyed.groupBy("bytes", "bucket").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    far = F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("tinyint") for p in PIVOTS])
    rows = cut_lineage(keyed.join(shared.hint("merge"), ["bytes", "bucket"]).withColumn("far", far))
    one, other = (rows.select("bytes", "bucket", fp.alias(name), F.col("far").alias(f"far_{name}")) for name in "ab")
    near = F.lit(True)
    for i in range(len(PIVOTS)):
        near = near & (F.abs(F.col("far_a")[i] - F.col("far_b")[i]) <= MAX_BITS)
    pairs = one.join(other.hint("merge"), ["bytes", "bucket"]).where((F.col("a") < F.col("b")) & near)
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row doc_id, fingerprint and component_id, the smallest document id that links lead to."""
    prints = cut_lineage(fingerprints(docs, size, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    members = connected_components(fingerprint_links(distinct.select("fingerprint")), "a", "b")
    linked = distinct.join(members.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    groups = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return (prints.join(linked.join(groups.hint("merge"), "component").select("fingerprint", "component_id").hint("merge"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest id; rows without an id come last.

    Ids may repeat or be missing, so every row gets a number of its own, written out once so that it stays the same.
    """
    taken = {c.lower() for c in docs.columns}
    row = next(name for i in count() if (name := f"row_number_{i}") not in taken)
    path = scratch_path(docs.sparkSession, "numbered-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = near_duplicate_groups(numbered.select(key.alias("doc_id"), F.col(text_col).alias("text")), size)
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row))
    return numbered.join(first.hint("merge"), row, "left_semi").drop(row)


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as 16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
