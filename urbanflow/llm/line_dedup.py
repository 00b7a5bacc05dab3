"""Removing lines that other documents already hold.

The keys of all lines seen so far are kept in sorted runs: tables bucketed
and sorted by the key's hash.  A new batch of documents finds its unseen keys
by a merge anti-join with every run, which needs no shuffle of the runs, and
adds those keys as a run of its own.  When a level has ``fanout`` runs, they
are merged into one run of the next level, so a key is rewritten only once
per level and few runs have to be asked.

A line's key is the line without ASCII white space at its ends and with A-Z
in lower case.  Lines whose key is shorter than ``min_length`` always stay.

Nulls: a NULL text counts as one empty line; a NULL document id counts as
larger than all others.  Rows that repeat a document id belong to the same
document and keep each other's lines.  Extra columns of the input are kept,
except that the result's columns replace those of the same name.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.session import scratch_path
from urbanflow.sources.tables import read_table

ASCII_SPACE = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


# Session settings under which Spark relies on the order of bucket files, and shuffles the runs that it merges.
RUN_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true", "spark.sql.unionOutputPartitioning": "false"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Use ``settings`` for the queries that run inside, then put the session's own back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class LineRuns:
    """Keys seen so far, as levels of sorted runs; each key with the smallest document id of its first batch.

    The runs are managed tables in the session's warehouse whose names begin
    with ``name``; ``drop`` removes those that this object made.  A run has one
    sorted file for each of the session's shuffle partitions, so that runs are
    joined to each other and to new keys without being shuffled or sorted.
    """

    def __init__(self, spark: SparkSession, name: str | None = None, buckets: int | None = None, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = name or f"line_runs_{uuid.uuid4().hex[:12]}"
        self.levels: list[list[str]] = [[]]
        self._made = 0

    def _write(self, keys: DataFrame, level: int) -> str:
        self._made += 1
        table = f"{self.name}_{self._made}"
        (keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(table))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)
        return table

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The keys that no run holds."""
        for table in [t for level in self.levels for t in level]:
            keys = keys.join(self.spark.table(table).hint("merge"), KEY, "left_anti")
        return keys

    def add_unseen(self, keys: DataFrame) -> DataFrame:
        """Add the keys (``KEY`` columns and first_doc, one row per key) that no run holds, and return just those."""
        return self.spark.table(self._write(self.unseen(keys), 0))

    def compact(self) -> None:
        """Merge every full level into one run of the next level."""
        level = 0
        while level < len(self.levels):
            if len(self.levels[level]) >= self.fanout:
                merged = self.levels[level]
                self.levels[level] = []
                rows = self.spark.table(merged[0])
                for table in merged[1:]:
                    rows = rows.unionAll(self.spark.table(table))
                self._write(rows, level + 1)
                for table in merged:
                    self.spark.sql(f"DROP TABLE {table}")
            level += 1

    def drop(self) -> None:
        for table in [t for level in self.levels for t in level]:
            self.spark.sql(f"DROP TABLE {table}")
        self.levels = [[]]


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """The rows of a batch whose line an earlier batch, or a smaller document id of this batch, already has.

    ``lines`` has the ``KEY`` columns and doc_id; its unseen keys are added to ``runs``.
    """
    firsts = runs.add_unseen(lines.groupBy(*KEY).agg(F.min("doc_id").alias("first_doc")))
    # With the document id in the join key, a line that very many documents share is spread over all tasks.
    first = firsts.select(*[F.col(k).alias(f"first_{k}") for k in KEY], "first_doc")
    same = F.lit(True)
    for k in KEY:
        same = same & (lines[k] == first[f"first_{k}"])
    return lines.join(first, same & lines["doc_id"].eqNullSafe(first["first_doc"]), "left_anti")


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, batches: int = 4, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with columns n_lines, n_dropped and kept_text: a line that several documents hold stays in the first only.

    Documents are taken in ``batches`` of ascending ids (numbers), as they
    would arrive over time; the result does not depend on their number.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "lines")
    bounds = docs.agg(F.percentile_approx(id_col, [i / batches for i in range(1, batches)])).first()[0] or []
    batch = F.lit(0)
    for bound in bounds:
        batch = batch + F.coalesce(F.col("doc_id") > bound, F.lit(True)).cast("int")
    key = line_key(F.col("line"))
    # Two hashes, 96 bits in all: chance collisions stay unlikely for trillions of lines.
    (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                 F.posexplode(text_lines(F.col(text_col))).alias("pos", "line"))
     .select("doc_id", "text_hash", "pos", key.alias("key")).where(F.char_length("key") >= min_length)
     .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("key_a"), F.hash("key").alias("key_b"),
             batch.alias("batch")).write.partitionBy("batch").parquet(f"{work}/keys"))
    repeated_schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_hash bigint, pos int"
    lines = spark.read.schema(f"{repeated_schema}, key_a bigint, key_b int, batch int").parquet(f"{work}/keys")
    runs = LineRuns(spark)
    with session_settings(spark, RUN_SETTINGS):
        for number in range(len(bounds) + 1):
            repeated = repeated_lines(lines.where(F.col("batch") == number), runs)
            repeated.select("doc_id", "text_hash", "pos").write.mode("append").parquet(f"{work}/repeated")
            runs.compact()
    runs.drop()
    # Names that no column of the input has.
    own_id, own_hash, gone, all_lines = (f"_{n}_{runs.name}" for n in ("id", "hash", "dropped", "lines"))
    dropped = (spark.read.schema(repeated_schema).parquet(f"{work}/repeated")
               .groupBy(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash))
               .agg(F.sort_array(F.collect_set("pos")).alias(gone)))
    joined = docs.join(dropped, docs[id_col].eqNullSafe(F.col(own_id)) & (F.xxhash64(docs[text_col]) == F.col(own_hash)), "left")
    # The kept lines are the stretches between dropped positions, so the work is linear in the number of lines.
    stretches = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(-1)), gone).alias("after"), F.concat(gone, F.array(F.size(all_lines))).alias("until")),
        lambda gap: F.slice(all_lines, gap["after"] + 2, gap["until"] - gap["after"] - 1))
    return (joined.withColumn(all_lines, text_lines(F.col(text_col)))
            .withColumn("n_lines", F.size(all_lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(gone), F.lit(0)).cast("long"))
            .withColumn("kept_text", F.when(F.col(gone).isNull(), F.coalesce(F.col(text_col), F.lit("")))
                        .otherwise(F.array_join(F.flatten(stretches), "\n")))
            .drop(own_id, own_hash, gone, all_lines))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and the SHA-256 of the text that stays."""
    result = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
