"""Lookups from data: keyed reductions, precedence merges and dimension joins.

Dimension tables (zones, ZIP lists) are reduced to one row per key before
they are joined, so a fact row can never be multiplied.  A dimension is
broadcast only after its row count has been checked against a bound; above
the bound the join stays a shuffle join, which adaptive execution may still
turn into a broadcast or split when a key is skewed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is one small job over the dimension.  Larger inputs are
    returned unchanged and join by shuffling on the key.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def row_hash(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row; which columns are NULL counts, so values that swap places with a NULL differ."""
    values = [F.col(c) for c in columns]
    nulls = F.concat(*[v.isNull().cast("string") for v in values])
    return [F.xxhash64(nulls, *values).alias("_hash_a"), F.xxhash64(F.lit(1), *reversed(values), nulls).alias("_hash_b")]


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key; the row with the highest ``order`` wins, NULL values included.

    Rows that tie on ``order`` must be copies of each other (as for line
    numbers of a file), otherwise the winner among them is arbitrary.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col(order)).alias(v) for v in values])


def merge_with_precedence(sources: Sequence[DataFrame], key: str, value: str) -> DataFrame:
    """Union keyed tables; for a key in several, the later source in the list wins.

    Each source must already hold one row per key.  A winning NULL value is
    kept as NULL.
    """
    ranked = None
    for priority, src in enumerate(sources):
        part = src.select(F.col(key), F.col(value), F.lit(priority).alias("_priority"))
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked.groupBy(key).agg(F.max_by(F.col(value), F.col("_priority")).alias(value))


def lookup_column(df: DataFrame, column: str, table: DataFrame, key: str, value: str,
                  out: str | None = None, on_miss: str = "null", default=None,
                  key_expr: Column | None = None, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                  checked_table: DataFrame | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``column`` with ``table``'s ``value`` for a matching ``key``.

    ``table`` must hold one row per key (see ``latest_per_key``), so the row
    count of ``df`` is preserved.  ``on_miss`` says what a key that is NULL
    or absent gives: ``null``, ``default`` (the ``default`` value; also used
    when the matched value is NULL), ``keep`` (the input value) or ``error``.
    ``key_expr`` overrides the expression matched against ``key``;
    ``checked_table`` passes a table already sized by ``broadcast_if_small``.
    """
    tag = uuid.uuid4().hex[:8]
    k, v, hit = f"_k_{tag}", f"_v_{tag}", f"_hit_{tag}"
    dim = checked_table if checked_table is not None else broadcast_if_small(
        table.select(F.col(key).alias("_key"), F.col(value).alias("_value")), max_broadcast_rows)
    dim = dim.select(F.col("_key").alias(k), F.col("_value").alias(v), F.lit(True).alias(hit))
    probe = key_expr if key_expr is not None else F.col(column)
    joined = df.join(dim, probe == F.col(k), "left")
    found = F.col(v)
    if on_miss == "null":
        result = found
    elif on_miss == "default":
        result = F.coalesce(found, F.lit(default))
    elif on_miss == "keep":
        result = F.when(F.col(hit).isNotNull(), found).otherwise(F.col(column))
    elif on_miss == "error":
        result = F.when(F.col(hit).isNotNull(), found).otherwise(
            F.raise_error(F.concat(F.lit(f"no {value} for {column} = "), F.col(column).cast("string"))))
    else:
        raise ValueError(f"unknown on_miss {on_miss!r}")
    # withColumn replaces an existing column in place, keeping the column order.
    return joined.withColumn(out or column, result).drop(k, v, hit)


def sized_dimension(table: DataFrame, key: str, value: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A (key, value) dimension in the shape ``lookup_column`` expects, sized once for reuse."""
    return broadcast_if_small(table.select(F.col(key).alias("_key"), F.col(value).alias("_value")), max_rows)
