"""Helpers for ``mapInArrow`` functions over text: small blocks, so that memory stays flat."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once.  A longer text is handled alone.
BLOCK_BYTES = 1 << 20


def blocks(batch: pa.RecordBatch, text: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts add up to at most ``max_bytes``, or hold one row."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) on end, and the offsets between them."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def limit_batches(spark: SparkSession, max_bytes: int = 4 * BLOCK_BYTES) -> None:
    """Have Spark pass rows to Python in Arrow batches of about ``max_bytes`` at most, however long the rows are.

    The setting stays for the session, as Spark reads it when a result is computed, which may
    be after an operator returned it.  No result depends on it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def map_text(df: DataFrame, keep: list[str], text: str, added: str,
             make: Callable[[], Callable[[pa.RecordBatch], dict[str, pa.Array]]], max_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add columns computed from ``text`` in Arrow blocks; return ``keep`` and the added columns.

    ``make`` runs once per task and returns the function from a block to its new
    columns, which the DDL string ``added`` describes.  Only ``keep`` and ``text`` are
    read, so other columns, whatever their names, never get in the way.
    """
    limit_batches(df.sparkSession)
    source = df.select(*keep, *([] if text in keep else [text]))
    schema = StructType([source.schema[k] for k in keep] + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = make()
        for batch in batches:
            for block in blocks(batch, text, max_bytes):
                new = columns(block)
                yield pa.RecordBatch.from_arrays([block.column(k) for k in keep] + list(new.values()), keep + list(new))
        # Spark keeps the process for later tasks, so memory goes back now.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` distinct rows, or all rows when there are no more, chosen by their hash: the same on each run."""
    place = F.xxhash64(F.lit("sample"), *df.columns)
    rows, distinct = df.agg(F.count("*"), F.approx_count_distinct(place)).first()
    if rows <= max_rows:
        return df
    if distinct > max_rows:
        df = df.filter(place < 2**64 * max_rows // distinct - 2**63)
    return df.distinct()


def held_out(key: str) -> Column:
    """True for the third of the rows that models never learn from (a null key counts as empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1
