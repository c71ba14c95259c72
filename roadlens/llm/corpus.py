"""Corpus tables, scratch tables and text slices shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.session import fresh_folder
from roadlens.sources.tables import read_table

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])
BENCHMARK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])
LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("quality", T.IntegerType()), T.StructField("toxic", T.IntegerType())])
EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("label", T.IntegerType())])
CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

#: Text handled at once inside a task.  Bounds Python memory whatever the
#: batch size; a single longer text still passes whole.
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", DOCUMENTS)


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "benchmark", BENCHMARK)


def conversations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "conversations", CONVERSATIONS)


def labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels", LABELS)


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings", EMBEDDINGS)


def stored(df: DataFrame, name: str, partition_by: str | None = None, group_bytes: int | None = None) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs a reread, never a recomputation, and
    every later use sees the same rows.  Rows of several megabytes need
    ``group_bytes``: Parquet else looks at a row group's size only after a
    hundred rows, and writer and reader hold a whole group in memory.
    """
    path = fresh_folder(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if group_bytes:
        writer = writer.options(**{"parquet.block.size": group_bytes, "parquet.page.size.row.check.min": 1,
                                   "parquet.page.size.row.check.max": 1})
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``limit`` bytes a slice.

    A longer single value gets a slice of its own.  Empty batches vanish.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def tidy(step: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A step on record batches that gives freed memory back at the end of its task.

    Python workers wait for further tasks and would keep it, several on one executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run


def utf8_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


_SPACES = np.zeros(256, bool)
_SPACES[list(b" \t\n\v\f\r")] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a common 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and the number of its text.

    Words are runs without ASCII white space.  The hash depends on the bytes
    alone, so it agrees between processes.
    """
    data = np.frombuffer(b"\n".join(texts) + bytes(8), np.uint8)
    inside = np.zeros(len(data) - 6, bool)
    inside[1:-1] = ~_SPACES[data[:-8]]
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    ahead = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    sizes = ends - starts
    found = mixed(sizes.astype(np.uint64))
    longer, at = np.arange(len(starts)), 0
    while len(longer):
        rest = np.minimum(sizes[longer] - at, 8).astype(np.uint64)
        piece = ahead[starts[longer] + at] << (np.uint64(64) - 8 * rest)
        found[longer] = mixed(found[longer] * np.uint64(31) + piece)
        at += 8
        longer = longer[sizes[longer] > at]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return found, np.searchsorted(text_ends, starts, "right")
