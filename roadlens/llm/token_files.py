"""Token files: documents as Huffman-coded token ids.

The ids of the whole corpus are counted once and get a canonical Huffman code
of limited length, so frequent ids take few bits and a table lookup decodes any
of them.  Documents are written in ascending ``doc_id`` order into blocks that
decode on their own.  A block lists the bit offset of every document and of
every ``LANE``-th id inside it; a reader starts at any of them, or decodes all
of them side by side.

A folder of token files holds two Parquet tables: ``code`` with the length of
each id's code, and ``blocks`` with one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored, text_slices
from roadlens.llm.word_table import encode_texts
from roadlens.session import fresh_folder

#: Ids between two checkpoints of a document.
LANE = 256
#: Payload bytes after which a block ends; a longer document has its own.
BLOCK_BYTES = 1 << 20
#: Longest code in bits, unless the vocabulary needs longer ones.
CODE_BITS = 16
#: Tokens in one range of document ids on average, and the most ranges.
BUCKET_TOKENS, MOST_BUCKETS = 16 << 20, 50_000

def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; at most one number per vocabulary entry reaches the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for part in text_slices(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "times"])

    rows = encoded.select("ids").mapInArrow(counted, "id long, times long").groupBy("id").agg(F.sum("times")).collect()
    counts = np.zeros(max((row[0] for row in rows), default=0) + 1, np.int64)
    for number, times in rows:
        counts[number] = times
    return counts


def code_lengths(counts: np.ndarray, longest: int = CODE_BITS) -> np.ndarray:
    """Bits per id of the best prefix code with none longer than ``longest``, by package-merge.

    Ids that never occur get no code (length 0).  On every level the cheapest
    pairs of the level before compete with the single ids; an id's length is the
    number of levels on which it is bought.
    """
    ids = np.flatnonzero(counts)
    ids = ids[np.argsort(counts[ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    longest = max(longest, int(len(ids) - 1).bit_length())
    levels, costs = [], np.zeros(0, np.int64)
    for _ in range(longest):
        pairs = costs[:len(costs) // 2 * 2].reshape(-1, 2).sum(axis=1)
        costs = np.concatenate([counts[ids], pairs])
        order = np.argsort(costs, kind="stable")
        costs = costs[order]
        levels.append(order < len(ids))
    bought = 2 * len(ids) - 2
    for single in reversed(levels):
        singles = int(single[:bought].sum())
        lengths[ids[:singles]] += 1
        bought = 2 * (bought - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; the lengths alone determine them."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for number in order[np.searchsorted(lengths[order], 1):].tolist():
        length = int(lengths[number])
        code <<= length - last
        codes[number], last = code, length
        code += 1
    return codes


def pack(documents: list[bytes], lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The coded documents, where each begins in bits (a byte of its own), and the bit offsets of all checkpoints."""
    sizes = np.array([len(ids) // 4 for ids in documents])
    ids = np.frombuffer(b"".join(documents), "<u4")
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    last = np.cumsum(sizes)
    document_bits = np.diff(ends[last - 1], prepend=0)
    document_starts = np.concatenate([[0], np.cumsum(-(-document_bits // 8) * 8)])
    shift = document_starts[:-1] - np.concatenate([[0], ends[last[:-1] - 1]])
    at = ends - bits + np.repeat(shift, sizes)
    # Every code touches at most two 32-bit words; disjoint bits add up without carry.
    value = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    words = np.zeros(int(document_starts[-1] // 32) + 2)
    words[:] = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), len(words))
    words[1:] += np.bincount(at >> 5, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), len(words))[:-1]
    place = np.arange(len(ids)) - np.repeat(last - sizes, sizes)
    return words.astype(">u4").tobytes()[:int(document_starts[-1] // 8)], document_starts, at[place % LANE == 0]


def unpack(payload: bytes, checkpoints: np.ndarray, n_tokens: np.ndarray, table: np.ndarray, longest: int) -> np.ndarray:
    """All ids of a block: every stretch between checkpoints advances by one id at a time.

    ``table`` maps the next ``longest`` bits to an id and, in its low byte, the
    bits that id takes.
    """
    data = np.frombuffer(payload + bytes(8), np.uint8)
    ahead = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    lanes = -(-n_tokens // LANE)
    sizes = np.full(int(lanes.sum()), LANE)
    sizes[np.cumsum(lanes) - 1] = n_tokens - (lanes - 1) * LANE
    order = np.argsort(-sizes, kind="stable")
    at, out = checkpoints[order].astype(np.int64), (np.cumsum(sizes) - sizes)[order]
    running = np.searchsorted(-sizes[order], -np.arange(LANE), "left")
    ids = np.zeros(int(n_tokens.sum()), "<u4")
    for step in range(int(sizes.max(initial=0))):
        now = at[:running[step]]
        entry = table[(ahead[now >> 3].astype(np.uint64) << (now & 7).astype(np.uint64)) >> np.uint64(64 - longest)]
        ids[out[:running[step]] + step] = entry >> 8
        now += entry & 255
    return ids


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    longest = int(lengths.max(initial=1))
    table = np.zeros(1 << longest, np.int64)
    codes = canonical_codes(lengths)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[np.searchsorted(lengths[order], 1):]
    spans = 1 << (longest - lengths[order].astype(np.int64))
    filled = np.repeat((order.astype(np.int64) << 8) | lengths[order], spans)
    table[:len(filled)] = filled
    return table, longest


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, bucket_tokens: int = BUCKET_TOKENS) -> str:
    """Encode all documents and write their token files; returns the folder.

    The block files in the order of their names hold the documents in the order
    of their ids, with about ``bucket_tokens`` ids in each.  Null texts count as empty and hold the end id alone.  Rows that share an id
    are all written, next to each other; null ids come first.  Other columns
    than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    encoded = stored(encode_texts(docs, tokenizer_path).select("doc_id", F.concat("ids", end).alias("ids")), "token-ids")
    counts = id_counts(encoded)
    lengths = code_lengths(counts)
    buckets = min(MOST_BUCKETS, int(counts.sum()) // bucket_tokens + 1)
    bounds = encoded.select(F.percentile_approx(
        "doc_id", [number / buckets for number in range(1, buckets)] or [0.5], 10 * buckets)).first()[0] or []
    shared = spark.sparkContext.broadcast((lengths, canonical_codes(lengths), np.array(bounds[:buckets - 1], np.int64)))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, codes, bounds = shared.value
        for part in text_slices(batches, "ids"):
            ids, documents = part.column("doc_id"), part.column("ids").to_pylist()
            payload, starts, marks = pack(documents, lengths, codes)
            sizes = np.array([len(one) // 4 for one in documents])
            lanes = -(-sizes // LANE)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.searchsorted(bounds, ids.fill_null(-1 << 63).to_numpy(), "right")), ids,
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lanes)]).astype(np.int32)), pa.array(marks - np.repeat(starts[:-1], lanes))),
                pa.array(sizes), pa.array([payload[start:end] for start, end in zip((starts // 8).tolist(), (starts[1:] // 8).tolist())], pa.binary())],
                ["bucket", "doc_id", "checkpoints", "n_tokens", "payload"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join neighbouring documents of a bucket until a block is full."""
        held, size, before = [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["bucket"] != held[0]["bucket"] or size >= BLOCK_BYTES):
                    yield block(held, before)
                    before = before + sum(one["n_tokens"] for one in held) if row["bucket"] == held[0]["bucket"] else 0
                    held, size = [], 0
                held.append(row)
                size += len(row["payload"])
        if held:
            yield block(held, before)

    def block(rows: list[dict], before: int) -> pa.RecordBatch:
        starts = np.cumsum([0, *(8 * len(row["payload"]) for row in rows)]).tolist()
        return pa.RecordBatch.from_pylist([{
            "bucket": rows[0]["bucket"], "before": before, "doc_ids": [row["doc_id"] for row in rows],
            "n_tokens": [row["n_tokens"] for row in rows],
            "checkpoints": [start + mark for start, row in zip(starts, rows) for mark in row["checkpoints"]],
            "payload": b"".join(row["payload"] for row in rows)}])

    folder = fresh_folder(spark, "token-files")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spark.createDataFrame([(number, int(length)) for number, length in enumerate(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")
    (encoded.mapInArrow(coded, f"bucket long, doc_id {id_type}, checkpoints array<long>, n_tokens long, payload binary")
     .repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket", "doc_id", "n_tokens", "payload")
     .mapInArrow(blocks, f"bucket long, before long, doc_ids array<{id_type}>, n_tokens array<long>, checkpoints array<long>, payload binary")
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` are packed
    as little-endian unsigned 32-bit integers.
    """
    lengths = np.array([row[0] for row in spark.read.parquet(f"{folder}/code").orderBy("id").select("bits").collect()], np.uint8)
    shared = spark.sparkContext.broadcast(decoding_table(lengths))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = part["n_tokens"].values.to_numpy()
                ids = unpack(part["payload"].as_py(), part["checkpoints"].values.to_numpy(), sizes, *shared.value)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), part["bucket"].as_py())), part["doc_ids"].values,
                    pa.array(ends - sizes + part["before"].as_py()), pa.array(sizes),
                    pa.array([found.tobytes() for found in np.split(ids, ends[:-1])], pa.binary())],
                    ["bucket", "doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # At most MOST_BUCKETS rows, so they may be broadcast.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("bucket").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (total, n) -> total + n)")).alias("total"))
               .select(F.col("bucket").alias("of"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    return (blocks.mapInArrow(decoded, f"bucket long, doc_id {id_type}, start long, n_tokens long, ids binary")
            .join(F.broadcast(offsets), F.col("bucket") == F.col("of"))
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"))
