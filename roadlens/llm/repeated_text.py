"""Removal of long byte strings that occur more than once in the corpus.

Equal strings must meet in one task.  Every window of ``WINDOW`` bytes is
therefore keyed by the short substring with the smallest hash in it: equal
windows have equal keys, and neighbouring windows mostly share that substring,
so the text travels as pieces a few hundred bytes long.  Only pieces whose key occurs again are
looked at further, and equal pieces travel once, with their number.

Each task joins its pieces into a shard, builds the shard's suffix array by
induced sorting and reads repeated windows off the common prefixes.  What is
repeated is mapped back to all copies of a piece and cut out of the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.corpus import mixed, stored, text_slices, utf8_values
from roadlens.llm.suffix_arrays import common_prefixes, suffix_array

WINDOW = 200
GRAM = 32
#: Substrings in a window, and the most windows that share one.
PIECE = WINDOW - GRAM + 1
LOW = np.uint64(0xFFFFFFFF)
#: Text of one suffix array, and of one of the blocks a more frequent key is split into.
SHARD_BYTES, BLOCK_BYTES = 2 << 20, 4 << 20
END = b"\xff"  # never occurs in UTF-8


def pieces(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Cut texts into pieces: ``text`` number, ``start``, ``windows``, ``key`` and a hash of the ``content``."""
    data = np.frombuffer(b"".join(texts) + bytes(GRAM + 8), np.uint8)
    ahead = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    total = len(data) - GRAM - 8
    gram = np.zeros(total, np.uint64)
    for at, factor in zip(range(0, GRAM, 8), (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        gram += ahead[at:at + total] * np.uint64(factor)
    gram = mixed(gram)
    # The upper half orders the substrings; the position below it tells which one won.
    least, width = (gram & ~LOW) | np.arange(total, dtype=np.uint64), 1
    while width < PIECE:
        step = min(width, PIECE - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    chosen = (least & LOW).astype(np.int64)
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    # A piece ends where another substring wins or the text's last window is passed.
    whole = np.zeros(total + 1, np.int8)
    some = sizes >= WINDOW
    np.add.at(whole, begins[some], 1)
    np.add.at(whole, (begins + sizes - WINDOW + 1)[some], -1)
    at = np.flatnonzero(np.cumsum(whole[:len(least)], dtype=np.int64))
    if not len(at):
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "windows", "key", "content")}
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (chosen[at[1:]] != chosen[at[:-1]])
    new |= np.isin(at, begins[some])
    first = np.flatnonzero(new)
    start, windows = at[first], np.diff(first, append=len(at))
    content, last = windows.astype(np.uint64), start + windows + WINDOW - 1 - GRAM
    for step in range(0, PIECE + WINDOW, GRAM):
        content = mixed(content * np.uint64(31) + gram[np.minimum(start + step, last)])
    text = np.searchsorted(begins, start, "right") - 1
    return {"text": text, "start": start - begins[text], "windows": windows,
            "key": gram[chosen[start]].view(np.int64), "content": content.view(np.int64)}


def cut_into_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents, with ``doc_id`` and ``text_hash`` of their document."""
    names = ["start", "windows", "key", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = pieces(utf8_values(part.column("text")))
            rows = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                                              *(pa.array(found[name].astype(kind)) for name, kind in zip(names, "iiqq"))],
                                             ["doc_id", "text_hash", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {id_type}, text_hash long, start int, windows int, key long, content long")


def repeated_windows(texts: list[bytes], times: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur more than once in a shard: piece number, first and last start."""
    text = np.frombuffer(END.join(texts) + END, np.uint8)
    sizes = np.array([len(one) + 1 for one in texts])
    piece = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    whole = ends[piece] - 1 - np.arange(len(text)) >= WINDOW
    neighbour, shared = common_prefixes(text, suffix_array(text, 2 * WINDOW), 2 * WINDOW + GRAM, ends - sizes)
    again = np.flatnonzero((shared >= WINDOW) & whole)
    again = again[whole[neighbour[again]]]
    repeated = whole & (np.array(times) > 1)[piece]
    repeated[again] = True
    repeated[neighbour[again]] = True
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    first, last = edges[::2], edges[1::2] - 1
    begins = (ends - sizes)[piece[first]]
    return piece[first], first - begins, last - begins


def find_repeats(shards: DataFrame) -> DataFrame:
    """``key``, ``content`` and the repeated bytes ``first`` to ``last`` of every piece."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size, group = [], set(), 0, None
        for batch in batches:
            for row in batch.to_pylist():
                now = (row["key"], row["low"], row["high"])
                if now != group and size >= SHARD_BYTES:
                    yield repeats(held)
                    held, seen, size = [], set(), 0
                group = now
                if (row["key"], row["content"]) not in seen:  # a piece in several blocks is no copy of itself
                    seen.add((row["key"], row["content"]))
                    held.append(row)
                    size += len(row["bytes"])
        if held:
            yield repeats(held)

    def repeats(rows: list[dict]) -> pa.RecordBatch:
        piece, first, last = repeated_windows([row["bytes"] for row in rows], [row["times"] for row in rows])
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[at]["key"] for at in piece], pa.int64()), pa.array([rows[at]["content"] for at in piece], pa.int64()),
             pa.array(first.astype(np.int32)), pa.array((last + WINDOW).astype(np.int32))], ["key", "content", "first", "last"])

    return (shards.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(found, "key long, content long, first int, last int"))


def piece_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of one copy of every wanted piece."""
    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for text, cuts in zip(utf8_values(part.column("text")), part.column("cuts").to_pylist()):
                texts = [text[cut["start"]:cut["start"] + cut["windows"] + WINDOW - 1] for cut in cuts]
                columns = [pa.array([cut[name] for cut in cuts], pa.int64()) for name in ("key", "content", "times")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["key", "content", "times", "bytes"])

    cuts = wanted.groupBy(F.col("at.doc_id").alias("of_id"), F.col("at.text_hash").alias("of_hash")).agg(
        F.collect_list(F.struct("at.start", "windows", "key", "content", "times")).alias("cuts"))
    return (docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")))
            .select("text", "cuts").mapInArrow(sliced, "key long, content long, times long, bytes binary"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    A byte goes if a string of ``WINDOW`` bytes over it also starts anywhere
    else in the corpus, in the same document too; strings are judged on the
    input.  ``kept`` holds the remaining bytes, which may end inside a
    character.  Null texts are empty; repeated rows are copies of each other.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    every = stored(cut_into_pieces(docs), "pieces")
    again = every.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    repeated = stored(every.join(again, "key", "left_semi"), "repeated-pieces")
    distinct = stored(repeated.groupBy("key", "content", "windows").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_hash", "start")).alias("at")), "distinct-pieces")
    # A key with very many different pieces is compared block by block.
    blocks = (distinct.groupBy("key").agg(F.sum(F.col("windows") + WINDOW).alias("size")).filter(F.col("size") > BLOCK_BYTES)
              .select("key", F.ceil(F.col("size") / BLOCK_BYTES).cast("int").alias("n_blocks")))
    shards = (piece_texts(docs, distinct).join(blocks, "key", "left").fillna(1, "n_blocks")
              .withColumn("block", F.pmod("content", "n_blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    spans = (repeated.join(find_repeats(shards.select("key", "low", "high", "content", "times", "bytes")), ["key", "content"])
             .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
             .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [remaining(text, [(span["first"], span["last"]) for span in spans or []])
                    for text, spans in zip(utf8_values(part.column("text")), part.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(
                pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def remaining(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, str, bytes]:
    """The text without the spans, with its digest and counts; touching spans are one."""
    kept, at, runs = [], 0, 0
    for first, last in sorted(spans):
        if first > at or not runs:
            kept.append(text[at:first])
            runs += 1
        at = max(at, last)
    kept = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept
