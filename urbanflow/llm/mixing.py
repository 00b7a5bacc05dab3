"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target share of all words.  A document first gets the
whole copies that its source's rate makes certain; the rest of the target is
filled by a sample of fixed size.  For that sample each document draws a
random number u and ranks by its odds u/(1-u), divided by the odds of its own
inclusion probability; the lowest ranks are taken until the words are used up.
A document is included as if every part of it that is as long as the source's
mean document were drawn on its own: the words come from long documents at
least as often as from short ones.  The random numbers depend on the document's
id and text and a seed only, so a rerun takes the same documents.

No group is ever sorted as a whole: ranks are counted in bins, and only the
rows of the one bin in which a source's words run out are put in order.

Nulls: a NULL text has size 0, a NULL source is a source of its own and comes
last.  Every row is a document of its own, also where ids repeat or are NULL.
Extra columns of the input are kept by ``repeat_documents`` and ignored
elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.llm.batches import cut_lineage, numbered_rows, stable_uniform
from urbanflow.operators.lookups import broadcast_if_small
from urbanflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Bins for each unit of the logarithm of a rank: none holds more than about a two-thousandth of a source's documents.
RANK_BINS = 512

# The rank of documents that cannot be drawn.
LAST_RANK = 1e4


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """One row per source: its size, its mean document's, its target and the copies a document gets on average.

    ``sizes`` has columns source and size.  Sources in code-point order, NULL
    last, take the ``weights`` in turn and share the total size by them.  No
    target exceeds ``max_copies`` times its source; what that cuts off goes
    to the other sources by weight.  That is one water level: a source gets
    ``min(max_copies * size, level * weight)``, and the level follows from
    the sources ordered by the level at which they are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Level if the sources before this one are full and this one and the later ones are not.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(below), F.lit(0))) / F.sum("weight").over(rest)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("most", F.col("source_size") * max_copies)
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "level"))).over(everything)["level"])
            .withColumn("target", F.least(F.col("most").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "mean_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))


def log_rank(u: Column, chance: Column, parts: Column) -> Column:
    """Logarithm of the odds of ``u`` over those of inclusion, when each of ``parts`` is included with ``chance``."""
    none = parts * F.log1p(-chance)  # logarithm of the chance that no part is
    return F.coalesce(F.ln(u / (1 - u)) + none - F.ln(-F.expm1(none)), F.lit(LAST_RANK))


def allocate_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` (row, doc_id, source, size, u) with source_size, target and the number of copies that the mix takes."""
    certain = F.floor("rate")
    chance = F.col("rate") - certain
    same = sizes["source"].eqNullSafe(targets["source"])
    # One row per source: a size-checked broadcast keeps a dominant source spread over all tasks.
    ranked = (sizes.join(broadcast_if_small(targets), same).drop(targets["source"])
              .withColumn("certain", certain).withColumn("budget", F.col("target") - certain * F.col("source_size"))
              .withColumn("rank", F.when(chance > 0, log_rank(F.col("u"), chance, F.col("size") / F.col("mean_size"))))
              .withColumn("bin", F.floor(F.col("rank") * RANK_BINS)))
    in_order = Window.partitionBy("source").orderBy("bin")
    last_bins = (ranked.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
                 .withColumn("upto", F.sum("words").over(in_order))
                 .where(F.col("upto") >= F.col("budget"))
                 .groupBy("source").agg(F.min_by(F.struct(F.col("bin").alias("last_bin"), (F.col("upto") - F.col("words")).alias("taken_before")),
                                                 F.col("bin")).alias("last"))
                 .select(F.col("source").alias("last_source"), "last.*"))
    placed = ranked.join(broadcast_if_small(last_bins), F.col("source").eqNullSafe(F.col("last_source")), "left").drop("last_source")
    border = F.col("bin") == F.col("last_bin")
    whole = placed.where(~F.coalesce(border, F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(False)).cast("int"))
    by_rank = Window.partitionBy("source").orderBy("rank", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The document at which the words run out is taken if that comes nearer to the target than leaving it.
    middle = F.col("taken_before") + F.sum("size").over(by_rank) - F.col("size") / 2
    split = placed.where(border).withColumn("extra", (middle <= F.col("budget")).cast("int"))
    return whole.unionByName(split).select("row", "doc_id", "source", "size", "source_size", "target",
                                           (F.col("certain") + F.col("extra")).cast("int").alias("copies"))


def document_sizes(docs: DataFrame, seed: int, row: str | None = None) -> DataFrame:
    """Number of words and random number of every document, computed once and kept for the several passes that follow."""
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(docs.select((F.col(row) if row else F.lit(0)).cast("long").alias("row"), "doc_id", "source", size.alias("size"),
                                   stable_uniform("doc_id", F.xxhash64("text"), seed=seed).alias("u")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3, seed: int = 17,
                  row: str | None = None) -> DataFrame:
    """Per document: size, source_size, target and ``copies``, how often the mix takes it; ``row`` names a key of the rows."""
    sizes = document_sizes(docs, seed, row)
    return allocate_copies(sizes, cut_lineage(source_targets(sizes, weights, max_copies)))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it has copies, its columns unchanged."""
    numbered, row = numbered_rows(docs)
    copies = mix_documents(numbered, row=row, **options).where("copies > 0")
    each = copies.select(F.col("row").alias(row), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select(row)
    return numbered.join(each, row).select(docs.columns)


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents: doc_id, size, source_size, target and the words taken, repeats counted."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
