"""Encoding and decoding through a table of distinct words.

A tokenizer that drops white space gives a word the same ids wherever it stands,
so every distinct word of the corpus is encoded once.  Documents are read in
parts.  A part numbers its distinct words, the most frequent first, and its texts
become lists of such numbers.  The words of all parts meet in buckets, by their
hash, where a word is encoded when it is first seen; its ids go back to every
part that has it and take the word's place in the texts.

Decoding joins every id to its piece in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from roadlens.llm.corpus import hashed_words, mixed, text_slices, tidy, utf8_values
from roadlens.llm.word_encoder import WordEncoder

#: Text of one part.  Larger parts repeat fewer words and need more memory.
PART_BYTES = 12 << 20
#: Parts are numbered from ``PARTITION_PARTS`` times their input partition on.
PARTITION_PARTS = 1 << 24


def packed(values: np.ndarray) -> bytes:
    """Numbers below 2^32 in little space: their lowest bytes first, then the next ones, compressed."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class Part:
    """Neighbouring documents, their distinct words and their texts as numbers of words."""

    def __init__(self, number: int, docs: pa.RecordBatch, encoder: WordEncoder):
        self.number, self.doc_ids = number, docs.column("doc_id")
        texts = pc.ascii_split_whitespace(encoder.folded(pc.fill_null(docs.column("text"), "")))
        words = pc.list_flatten(texts)
        filled = pc.greater(pc.binary_length(words), 0)  # white space at an end leaves an empty word
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(texts))])
        self.sizes = np.diff(np.concatenate([[0], np.cumsum(filled)])[ends])
        found = words.filter(filled).dictionary_encode()
        places = found.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(places, minlength=len(found.dictionary)), kind="stable")
        numbers = np.empty(len(by_frequency), np.int64)
        numbers[by_frequency] = np.arange(len(numbers))
        self.words, self.texts = found.dictionary.take(pa.array(by_frequency)), numbers[places]
        self.hashes = hashed_words(self.lines(np.array([0, len(numbers)])))[0]

    def lines(self, bounds: np.ndarray, order: np.ndarray | None = None) -> list[bytes]:
        """The words between neighbouring bounds, one on a line, perhaps in another order."""
        words = self.words if order is None else self.words.take(pa.array(order))
        return utf8_values(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), "\n"))

    def word_sum(self, numbers: np.ndarray) -> int:
        """A sum over some of the words and their numbers; sums of pieces add up to that of the whole."""
        return int(mixed(self.hashes[numbers] + mixed(numbers.astype(np.uint64))).view(np.int64).sum())


def parts(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, part_bytes: int) -> Iterator[Part]:
    first = TaskContext.get().partitionId() * PARTITION_PARTS
    for number, docs in enumerate(text_slices(batches, limit=part_bytes), first):
        yield Part(number, docs, encoder)


def part_words(docs: DataFrame, tokenizer_path: str, part_bytes: int, buckets: int) -> DataFrame:
    """The distinct words of every part, one row per part and bucket."""
    @tidy
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, WordEncoder.of(tokenizer_path), part_bytes):
            bucket = (part.hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            bounds = np.append(bounds[:-1][np.diff(bounds) > 0], len(order))
            yield pa.RecordBatch.from_pylist([{
                "part": part.number, "bucket": int(bucket[order[start]]), "numbers": packed(order[start:end]),
                "word_sum": part.word_sum(order[start:end]), "words": zstandard.compress(lines, 1)}
                for start, end, lines in zip(bounds, bounds[1:], part.lines(bounds, order))],
                pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("numbers", pa.binary()), ("word_sum", pa.int64()), ("words", pa.binary())]))

    return docs.select("doc_id", "text").mapInArrow(words, "part long, bucket long, numbers binary, word_sum long, words binary")


def part_texts(docs: DataFrame, tokenizer_path: str, part_bytes: int) -> DataFrame:
    """The texts of every part as numbers of its words, one row per part."""
    @tidy
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, WordEncoder.of(tokenizer_path), part_bytes):
            yield pa.RecordBatch.from_arrays([
                pa.array([part.number]), pa.array([packed(part.texts)]), pa.array([part.word_sum(np.arange(len(part.words)))]),
                pa.ListArray.from_arrays(pa.array([0, len(part.doc_ids)], pa.int32()), part.doc_ids), pa.array([packed(part.sizes)])],
                ["part", "numbers", "word_sum", "doc_ids", "sizes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        texts, f"part long, numbers binary, word_sum long, doc_ids array<{id_type}>, sizes binary")


def encoded_words(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """The ids of the words, each distinct word encoded once; ``sizes`` has the number of ids of each."""
    @tidy
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bucket = WordEncoder.of(tokenizer_path), None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    encoder.clear()
                    bucket = row["bucket"]
                ids = [encoder[word] for word in zstandard.decompress(row["words"]).split(b"\n")]
                yield pa.RecordBatch.from_pylist([{
                    "part": row["part"], "numbers": row["numbers"], "word_sum": row["word_sum"],
                    "sizes": packed(np.array([len(one) // 4 for one in ids])), "ids": packed(np.frombuffer(b"".join(ids), "<u4"))}])
        encoder.clear()

    return (words.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(encoded, "part long, numbers binary, word_sum long, sizes binary, ids binary"))


def text_ids(words: list[dict], texts: dict) -> list[bytes]:
    """The ids of a part's texts, from the rows with its words and the row with its texts."""
    total = np.array([row["word_sum"] for row in words], np.int64).sum()
    if total != texts["word_sum"]:
        raise RuntimeError("the documents changed between two readings; store them before encoding")
    numbers, sizes, ids = (np.concatenate([np.zeros(0, "<u4"), *(unpacked(row[name]) for row in words)]) for name in ("numbers", "sizes", "ids"))
    size, start = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    size[numbers], start[numbers] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
    found = unpacked(texts["numbers"])
    bounds = np.cumsum(np.concatenate([[0], unpacked(texts["sizes"])]), dtype=np.int64).tolist()
    return [ids_of(found[at:end], size, start, ids) for at, end in zip(bounds, bounds[1:])]


def ids_of(words: np.ndarray, size: np.ndarray, start: np.ndarray, ids: np.ndarray) -> bytes:
    """The ids of a text: for each of its words the stretch of ``ids`` that is the word's."""
    lengths = size[words]
    ends = np.cumsum(lengths)
    return ids[np.arange(lengths.sum()) + np.repeat(start[words] - ends + lengths, lengths)].tobytes()


def encode_texts(docs: DataFrame, tokenizer_path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, as little-endian unsigned 32-bit integers.

    The ids equal those of the tokenizer on the whole text without added special
    tokens.  Null and empty texts have none.  Every row gives one row, repeated rows
    and ids included; columns other than ``doc_id`` and ``text`` are ignored.

    The documents are read twice and must come in the same order both times, as a
    stored table does; a difference is noticed and stops the job.
    """
    id_type = docs.schema["doc_id"].dataType
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = encoded_words(part_words(docs, tokenizer_path, part_bytes, buckets), tokenizer_path)

    @tidy
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["doc_ids"] is None:
                    words.append(row)
                else:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"], to_arrow_type(id_type)), pa.array(text_ids(words, row), pa.binary())], ["doc_id", "ids"])
                    words = []

    return (part_texts(docs, tokenizer_path, part_bytes).unionByName(words, allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", F.col("doc_ids").isNotNull())
            .mapInArrow(joined, f"doc_id {id_type.simpleString()}, ids binary"))


def vocabulary(spark, tokenizer_path: str) -> DataFrame:
    """``id`` and ``piece`` of every entry of a tokenizer's vocabulary, special tokens included."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if tokenizer.decoder is not None:
        raise ValueError(f"{tokenizer_path} has a decoder of its own, so its pieces are not simply joined by blanks")
    return spark.createDataFrame([(number, piece) for piece, number in tokenizer.get_vocab().items()], "id int, piece string")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the pieces of the ids with blanks between them.

    The distinct ids of some neighbouring documents become rows ahead of them and
    are joined to the vocabulary, whose size bounds the broadcast.  Nothing is
    shuffled, so the pieces arrive ahead of their documents.  Ids outside the
    vocabulary have no piece.
    """
    id_type = encoded.schema["doc_id"].dataType
    names = ["doc_id", "ids", "id"]

    @tidy
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            ids = np.unique(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(ids), to_arrow_type(id_type)), pa.nulls(len(ids), pa.binary()), pa.array(ids, pa.int32())], names)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.nulls(part.num_rows, pa.int32())], names)

    @tidy
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, complete = [], False
        for batch in batches:
            is_text = np.asarray(batch.column("ids").is_valid())
            bounds = [0, *np.flatnonzero(is_text[1:] != is_text[:-1]) + 1, batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                part = batch.slice(start, end - start)
                if is_text[start]:
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), joined_pieces(part.column("ids").to_pylist(), table)], ["doc_id", "ids", "text"])
                else:
                    table = [part] if complete else [*table, part]
                complete = is_text[start]

    return (encoded.select("doc_id", "ids").mapInArrow(spread, f"doc_id {id_type.simpleString()}, ids binary, id int")
            .join(F.broadcast(vocabulary(encoded.sparkSession, tokenizer_path)), "id", "left")
            .select(*names, "piece").mapInArrow(decoded, f"doc_id {id_type.simpleString()}, ids binary, text string"))


def joined_pieces(texts: list[bytes], table: list[pa.RecordBatch]) -> pa.Array:
    """The texts that packed ids spell, from a table of ``id`` in ascending order and ``piece``."""
    known = pa.Table.from_batches(table).filter(pc.field("piece").is_valid()) if table else pa.table({"id": [], "piece": pa.array([], pa.string())})
    numbers, ids = known.column("id").to_numpy(), np.frombuffer(b"".join(texts), "<u4")
    spelled = np.isin(ids, numbers)
    ends = np.concatenate([[0], np.cumsum(spelled)])[np.cumsum([0, *(len(text) // 4 for text in texts)])]
    pieces = known.column("piece").combine_chunks().take(pa.array(np.searchsorted(numbers, ids[spelled])))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), " ")
