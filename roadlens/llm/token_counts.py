"""Token counts per document without encoding whole documents.

Text is cut into pre-tokens: a run of spaces with the word after it, or one
line break.  No piece of the vocabulary reaches across such a cut, so a
document's token count is the sum over its pre-tokens.  The per-document
frequencies are brought together by pre-token, where each distinct one is
counted once and joined to all of its frequencies; the products are summed per
document.  Token ids are never materialised.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadlens.llm.corpus import text_slices

#: The vocabulary writes a space as this character; in a text it counts as one.
SPACE = "▁"
PRE_TOKEN = re.compile(f"[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+|\n")
BYTE_PIECE = re.compile(r"<0x[0-9A-F]{2}>")
#: Text whose documents share one set of frequency lists.  More text means
#: fewer repeated pre-tokens in the shuffle and more memory in the task.
PART_BYTES = 12 << 20
#: An entry of a frequency list holds a row number below ``PART_ROWS`` and, above it, how often:
#: up to ``MOST_TIMES``, so a pre-token that is more frequent in a document takes several entries.
ENTRY = np.dtype("<u2")
PART_ROWS = 1 << 13
MOST_TIMES = (1 << 3) - 1
#: Entries summed at once after the join.
SUM_ENTRIES = 2 << 20
#: Input partitions within which a pre-token is counted only once, and the shares
#: that their pre-tokens are dealt into.  A document has at most one partial sum per share.
SHARED_PARTITIONS, SHARES = 16, 16
#: Pre-tokens that travel in one row.  Spark's cost per row far exceeds that per list element.
ROW_TOKENS = 32
#: Documents whose sums a task holds at once.
HELD_ROWS = 4 << 20
#: Parts are numbered from ``PARTITION_PARTS`` times their input partition on.
PARTITION_PARTS = 1 << 24


@lru_cache(maxsize=2)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """Load a model and check that its pieces respect the pre-token cuts."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if not BYTE_PIECE.fullmatch(piece) and ("\n" in piece or SPACE in piece.lstrip(SPACE)):
            raise ValueError(f"piece {piece!r} joins two words or lines, so texts cannot be counted word by word")
    return model


def pre_tokens(text: str | None) -> list[str]:
    """A text's pre-tokens; the opening space is the one the model adds itself."""
    return PRE_TOKEN.findall(" " + text) if text else []


def count_pieces(model: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> list[int]:
    """Vocabulary pieces of each pre-token as it stands inside a text.

    A line break in front keeps the model from adding its opening space to the
    pre-token itself; those two pieces are taken off again.
    """
    return [len(ids) - 2 for ids in model.encode(["\n" + token for token in tokens], num_threads=1)]


def packed_lists(tokens: list[list[str]]) -> tuple[pa.Array, list[bytes]]:
    """The distinct pre-tokens of some texts and, for each, its packed ``(row, times)`` entries."""
    encoded = pa.array([token for found in tokens for token in found], pa.string()).dictionary_encode()
    rows = np.repeat(np.arange(len(tokens)), [len(found) for found in tokens])
    pairs, times = np.unique(encoded.indices.to_numpy().astype(np.int64) * PART_ROWS + rows, return_counts=True)
    needed = -(-times // MOST_TIMES)
    entries = np.repeat(pairs % PART_ROWS + PART_ROWS * np.where(needed > 1, MOST_TIMES, times), needed)
    ends = np.cumsum(needed)
    entries[ends - 1] = pairs % PART_ROWS + PART_ROWS * (times - (needed - 1) * MOST_TIMES)
    packed = entries.astype(ENTRY).tobytes()
    last = ENTRY.itemsize * np.concatenate([[0], ends])[np.searchsorted(pairs, np.arange(len(encoded.dictionary) + 1) * PART_ROWS)]
    return encoded.dictionary, [packed[start:end] for start, end in zip(last.tolist(), last[1:].tolist())]


def pre_token_frequencies(docs: DataFrame) -> DataFrame:
    """Inverted frequency lists: per part and pre-token, in which rows it occurs and how often.

    A row holds some pre-tokens whose hashes follow each other, from ``hash`` on,
    with their entries end to end and in ``sizes`` the number of entries of each.

    A part is a run of neighbouring documents, numbered inside it, which keeps
    the lists small on the wire.  One more row per part, without
    pre-tokens, holds its documents' ids and sizes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["part", "share", "hash", "pre_tokens", "sizes", "entries", "doc_ids"]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * PARTITION_PARTS
        for part in text_slices(batches, limit=PART_BYTES):
            for start in range(0, part.num_rows, PART_ROWS):
                yield from lists(number, part.slice(start, PART_ROWS))
                number += 1

    def lists(number: int, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, ids = part.column("text").to_pylist(), part.column("doc_id")
        sizes = np.array([len(text.encode()) if text else 0 for text in texts], "<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([0]), pa.array([0]), pa.nulls(1, pa.list_(pa.string())), pa.array([sizes.tobytes()], pa.binary()), pa.nulls(1, pa.binary()),
             pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), ids)], names)
        tokens, entries = packed_lists([pre_tokens(text) for text in texts])
        if not entries:
            return
        hashes = np.array([zlib.crc32(token.encode()) for token in tokens.to_pylist()])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        share = hashes * SHARES >> 32
        bounds = np.searchsorted(share, np.arange(SHARES + 1)).tolist()
        starts = np.concatenate([np.arange(start, end, ROW_TOKENS) for start, end in zip(bounds, bounds[1:])])
        ends = np.append(starts[1:], len(order))
        ordered = [entries[at] for at in order.tolist()]
        numbers = np.array([len(one) // ENTRY.itemsize for one in ordered], "<u4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts), number)), pa.array(share[starts]), pa.array(hashes[starts]),
             pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)).astype(np.int32)), tokens.take(pa.array(order))),
             pa.array([numbers[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()),
             pa.array([b"".join(ordered[start:end]) for start, end in zip(starts, ends)], pa.binary()),
             pa.nulls(len(starts), pa.list_(ids.type))], names)

    return docs.select("doc_id", "text").mapInArrow(
        frequencies, f"part long, share long, hash long, pre_tokens array<string>, sizes binary, entries binary, doc_ids array<{id_type}>")


def summed(lists: DataFrame, model_path: str) -> DataFrame:
    """Partial token sums per document, and one row with its id and size.

    Rows come in order of their hashes, so equal pre-tokens are close together and counted once.
    """
    id_type = lists.schema["doc_ids"].dataType.elementType
    id_arrow = to_arrow_type(id_type)
    names = ["row", "doc_id", "n_bytes", "n_tokens"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, sums = [], 0, (np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            opening = pc.is_null(batch.column("pre_tokens"))
            for part in batch.filter(opening).to_pylist():
                sizes = np.frombuffer(part["sizes"], "<i8")
                yield rows(part["part"] * PART_ROWS + np.arange(len(sizes)), np.zeros(len(sizes)), part["doc_ids"], sizes)
            held.append(batch.filter(pc.invert(opening)))
            size += pc.sum(pc.binary_length(held[-1].column("entries"))).as_py() or 0
            if size >= ENTRY.itemsize * SUM_ENTRIES:
                sums = added(held, *sums)
                held, size = [], 0
            if len(sums[0]) > HELD_ROWS:
                yield rows(*sums)
                sums = sums[0][:0], sums[1][:0]
        yield rows(*(added(held, *sums) if held else sums))

    def added(batches: list[pa.RecordBatch], row: np.ndarray, n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sums so far together with those of more frequency lists."""
        table = pa.Table.from_batches(batches)
        numbers = np.frombuffer(b"".join(table.column("sizes").to_pylist()), "<u4")
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY).astype(np.int64)
        tokens = pc.list_flatten(table.column("pre_tokens")).combine_chunks().dictionary_encode()
        pieces = np.array(count_pieces(load_model(model_path), tokens.dictionary.to_pylist()), np.int64)[tokens.indices.to_numpy()]
        parts = np.repeat(table.column("part").to_numpy(), pc.list_value_length(table.column("pre_tokens")).to_numpy())
        found = np.repeat(parts * PART_ROWS, numbers) + entries % PART_ROWS
        row, of = np.unique(np.concatenate([row, found]), return_inverse=True)
        return row, np.bincount(of, np.concatenate([n_tokens, np.repeat(pieces, numbers) * (entries // PART_ROWS)]), len(row))

    def rows(row, n_tokens, ids=None, sizes=None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(row), pa.nulls(len(row), id_arrow) if ids is None else pa.array(ids, id_arrow),
             pa.nulls(len(row), pa.int64()) if sizes is None else pa.array(sizes), pa.array(n_tokens.astype(np.int64))], names)

    return lists.mapInArrow(
        sums, f"row long, doc_id {id_type.simpleString()}, n_bytes long, n_tokens long")


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it is ``over_limit``.

    Counts equal those of the model on the whole text, without begin, end or
    added tokens.  Null and empty texts have no tokens.  Every input row gives
    one output row, repeated rows and ids included; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    # A common word has a list in every part.  Only neighbouring input partitions bring theirs together,
    # which bounds the lists; the word is counted again for the next ones.
    near = F.floor(F.col("part") / (PARTITION_PARTS * SHARED_PARTITIONS))
    lists = pre_token_frequencies(docs).repartition(near, "share").sortWithinPartitions("hash")
    return (
        summed(lists, model_path).groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
