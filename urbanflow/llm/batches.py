"""Shared helpers of the text operators: bounded Arrow blocks, lineage cuts and stable random numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.session import checkpoint_root, scratch_path

# Bytes of one column that a task holds in Python at a time; a longer single text is a block of its own.
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the Arrow batches that hold at most ``max_bytes`` of the binary ``column``, in the same order."""
    for batch in batches:
        lengths = [len(v) if v is not None else 0 for v in memory_views(batch.column(column))]
        first, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > max_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += n
        if len(lengths) > first:
            yield batch.slice(first)


def memory_views(column: pa.Array) -> Iterator[memoryview | None]:
    """The values of a binary column without copying them."""
    for value in column:
        buffer = value.as_buffer()
        yield None if buffer is None else memoryview(buffer)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The values of a binary column; a null text counts as empty."""
    return [v or b"" for v in column.to_pylist()]


def filter_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[bytes]], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose text is accepted, each judged on its own, whatever its id.

    Every task calls ``prepare`` once and gives the result its texts, block by block.
    """

    def accepted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = prepare()
        for block in text_blocks(batches, "text"):
            yield block.filter(pa.array(accept(text_bytes(block.column("text").cast(pa.binary()))), pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, written out once so that it stays the same, and that column's name."""
    taken = {c.lower() for c in docs.columns}
    row = next(name for i in count() if (name := f"row_number_{i}") not in taken)
    path = scratch_path(docs.sparkSession, "numbered-rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), row


def stable_uniform(*columns: Column | str, seed: int) -> Column:
    """A number in (0, 1) that depends only on the columns' values and the seed, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
