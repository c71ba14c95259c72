"""Benchmark decontamination over a positional inverted index.

The training texts are indexed once: each part of the corpus keeps, for every
distinct word, the sorted positions at which it occurs.  A phrase is looked up
from its rarest word: that word's positions, shifted to the phrase's start, are
intersected with the shifted positions of the other words, next rarest first.
With ``slack`` the other words may lie that many places off, which finds the
words near each other instead of the exact phrase.

The index is split by documents, so a lookup needs no shuffle and a word in
every document is no hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored, text_slices, utf8_values

#: Maps A-Z to a-z and every ASCII byte that is no digit or letter to a blank.
#: Bytes of other characters stay, so they are parts of words.
FOLD = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
             for byte in range(256))
#: Text that one part of the index covers.
PART_BYTES = 4 << 20
#: Size of the index's row groups, which tasks hold whole; a part is never divided.
GROUP_BYTES = 16 << 20
#: Phrase texts sent to the tasks at once; more are looked up in further passes.
PHRASE_BYTES = 16 << 20


def words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index, one row per part of the corpus.

    ``doc_ids`` and ``starts`` say which documents it holds and at which
    position each begins; one position between two documents stays free, so no
    exact phrase crosses them.  The sorted positions of word ``i`` of ``terms`` are
    ``positions[offsets[i]:offsets[i + 1]]``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, limit=PART_BYTES), first):
            found = [words(text) for text in utf8_values(part.column("text"))]
            lengths = np.array([len(doc) for doc in found])
            starts = np.concatenate([[0], np.cumsum(lengths + 1)])
            encoded = pa.array([word for doc in found for word in doc], pa.binary()).dictionary_encode()
            codes = encoded.indices.to_numpy()
            places = np.arange(len(codes)) + np.repeat(np.arange(len(found)), lengths)
            order = np.argsort(codes, kind="stable")
            offsets = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(encoded.dictionary)))])
            row = [part.column("doc_id"), pa.array(starts.astype(np.int32)), encoded.dictionary,
                   pa.array(offsets.astype(np.int32)), pa.array(places[order].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in row)],
                ["part", "doc_ids", "starts", "terms", "offsets", "positions"])

    return stored(docs.select("doc_id", "text").mapInArrow(
        indexed, f"part long, doc_ids array<{id_type}>, starts array<int>, terms array<binary>, offsets array<int>, positions array<int>"),
        "phrase-index", group_bytes=GROUP_BYTES)


def phrase_windows(text: bytes, length: int) -> list[tuple[bytes, ...]]:
    """Runs of ``length`` consecutive words; a shorter text is one run, one without words none."""
    found = words(text)
    return [tuple(found[at:at + length]) for at in range(max(1, len(found) - length + 1))] if found else []


def locate(lists: list[np.ndarray], slack: int, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of each match of a phrase, given the sorted positions of each of its words.

    Word ``i`` stands ``i`` places after the start, or up to ``slack`` places
    off; the rarest word's place fixes the start.  ``begins`` holds where each
    document begins and the last one ends: all words lie in the rarest word's
    document.
    """
    order = sorted(range(len(lists)), key=lambda word: len(lists[word]))
    rarest = lists[order[0]]
    starts = rarest - order[0]
    document = np.searchsorted(begins, rarest, "right")
    low, high = begins[document - 1], begins[document] - 2
    first = last = rarest
    for word in order[1:]:
        places, expected = lists[word], starts + word
        nearest = np.searchsorted(places, np.maximum(expected - slack, low))
        found = nearest < len(places)
        found[found] = places[nearest[found]] <= np.minimum(expected + slack, high)[found]
        place = places[nearest[found]]
        starts, low, high = starts[found], low[found], high[found]
        first, last = np.minimum(first[found], place), np.maximum(last[found], place)
        if not len(starts):
            break
    return first, last


def phrase_batches(phrases: DataFrame, length: int) -> Iterator[tuple[list[bytes], np.ndarray, list]]:
    """The phrase windows in batches of bounded size: vocabulary, windows, item ids.

    A window is a row of word numbers, filled up with -1.
    """
    def batch(items: list[tuple]) -> tuple[list[bytes], np.ndarray, list]:
        numbers: dict[bytes, int] = {}
        found = [(item, window) for item, text in items for window in phrase_windows(text, length)]
        windows = np.full((len(found), length), -1, np.int32)
        for row, (_, window) in enumerate(found):
            windows[row, :len(window)] = [numbers.setdefault(word, len(numbers)) for word in window]
        return list(numbers), windows, [item for item, _ in found]

    items, size = [], 0
    for item, text in phrases.select("item_id", "text").toLocalIterator():
        encoded = (text or "").encode()
        items.append((item, encoded))
        size += len(encoded)
        if size >= PHRASE_BYTES:
            yield batch(items)
            items, size = [], 0
    yield batch(items)


def find_phrases(index: DataFrame, phrases: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of ``length`` words of the phrases occur in the indexed documents.

    Returns ``part`` and ``row`` of the document in the index, ``item_id`` of
    the phrase, and the ``first`` and ``last`` word matched; overlapping windows
    of an item form one span.  ``slack`` above zero returns proximity matches.
    """
    spark = index.sparkSession
    id_type = phrases.schema["item_id"].dataType.simpleString()
    schema = f"part long, row int, item_id {id_type}, first int, last int"

    def search(shared):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    part = {name: batch.column(name)[row] for name in batch.schema.names}
                    rows = list(spans(part, *shared.value))
                    yield pa.RecordBatch.from_pylist(rows, matches_schema)
        return found

    def spans(part: dict, vocabulary: list[bytes], windows: np.ndarray, items: list) -> Iterator[dict]:
        if not len(windows):
            return
        numbers = pc.fill_null(pc.index_in(pa.array(vocabulary, pa.binary()), part["terms"].values), -1).to_numpy()
        offsets, positions = part["offsets"].values.to_numpy(), part["positions"].values.to_numpy()
        starts = part["starts"].values.to_numpy()
        open_end: dict = defaultdict(list)
        for at in np.flatnonzero(((windows < 0) | (numbers[windows] >= 0)).all(axis=1)):
            terms = numbers[windows[at][windows[at] >= 0]]
            firsts, lasts = locate([positions[offsets[term]:offsets[term + 1]] for term in terms], slack, starts)
            for hit in zip(firsts.tolist(), lasts.tolist()):
                open_end[items[at]].append(hit)
        for item, hits in open_end.items():
            hits.sort()
            first, last = hits[0]
            for start, end in [*hits[1:], (1 << 31, 0)]:
                if start > last + 1 or np.searchsorted(starts, start, "right") != np.searchsorted(starts, first, "right"):
                    row = int(np.searchsorted(starts, first, "right")) - 1
                    yield {"part": part["part"].as_py(), "row": row, "item_id": item,
                           "first": first - int(starts[row]), "last": last - int(starts[row])}
                    first, last = start, end
                last = max(last, end)

    matches_schema = pa.schema([("part", pa.int64()), ("row", pa.int32()), ("item_id", pa.string() if id_type == "string" else pa.int64()),
                                ("first", pa.int32()), ("last", pa.int32())])
    matches = spark.createDataFrame([], schema)
    for batch in phrase_batches(phrases, length):
        matches = matches.unionAll(index.mapInArrow(search(spark.sparkContext.broadcast(batch)), schema))
    return matches


def contamination(docs: DataFrame, phrases: DataFrame, length: int = 10, slack: int = 0) -> DataFrame:
    """One row per document: how many of its words lie in windows of benchmark items.

    ``n_words``, ``n_hit`` (words covered by a matched window), ``n_items``
    (items with a match), ``items_sha256`` of their ids, sorted as strings and
    joined by commas, and ``contaminated``.  Null texts have no words.  Every
    input row gives a row; an item id that occurs twice counts once, and a null
    item id marks words but is no item.
    """
    index = build_index(docs)
    order = Window.partitionBy("part", "row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        find_phrases(index, phrases, length, slack)
        .withColumn("covered", F.coalesce(F.max("last").over(order), F.lit(-1)))
        .groupBy("part", "row")
        .agg(F.sum(F.greatest(F.col("last") - F.greatest(F.col("first") - 1, "covered"), F.lit(0))).alias("n_hit"),
             F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    every = index.select("part", F.posexplode(F.arrays_zip(
        "doc_ids", F.expr("transform(doc_ids, (id, i) -> starts[i + 1] - starts[i] - 1)").alias("n_words")))
        .alias("row", "doc"))
    return every.join(hits, ["part", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def clean_of_benchmarks(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The documents without any benchmark window; all columns stay.

    A document id is dropped when any row with it is contaminated.
    """
    hit = contamination(docs, phrases).filter("contaminated").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
