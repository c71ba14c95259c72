"""Near-duplicate documents: a Jaccard join on word shingles through an LSH forest.

A document is the set of its five-word shingles.  Each tree of the forest gives
it a label of MinHash values; documents sorted by label form a prefix trie, and
similar ones share long prefixes.  The matched prefix starts at full length and
is shortened until a pair at the threshold meets in some tree with the target
recall.  Documents that meet are then compared exactly.

Copies with equal shingles collapse into one text first.  The texts that meet,
directly or through others, are compared block by block, so a group of any size
is spread over tasks and its pairs are counted where they are found, never
written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connected_components
from roadlens.llm.corpus import hashed_words, mixed, stored, text_slices, utf8_values

SHINGLE_WORDS = 5
TREES, LABEL_LENGTH = 16, 8
#: Texts of a group that are compared with each other at once.
BLOCK_TEXTS = 256
#: Shared shingles handled at once while a block is compared.
BLOCK_SHINGLES = 4096
_random = np.random.default_rng(5)
MULTIPLIERS = _random.integers(1, 1 << 32, TREES * LABEL_LENGTH, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, TREES * LABEL_LENGTH, np.uint32)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest label prefix at which a pair at the threshold is still found with the recall."""
    length = LABEL_LENGTH
    while length > 1 and 1 - (1 - threshold ** length) ** TREES < recall:
        length -= 1
    return length


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of the texts, and where each text's begin.

    A text of fewer than five words is one shingle, one without words has none.
    """
    words, of = hashed_words(texts)
    counts = np.bincount(of, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    windows = np.where(counts, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    number = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(number)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[number]
    ends = (begins + counts)[number]
    found = np.zeros(len(number), np.uint64)
    for word in range(SHINGLE_WORDS):
        inside = at + word < ends
        found[inside] = mixed(found[inside] * np.uint64(31) + words[at[inside] + word])
    order = np.lexsort((found, number))
    found, number = found[order], number[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (number[1:] != number[:-1])
    return found[first], np.searchsorted(number[first], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_key`` of the shingle set and the label prefix in every tree.

    ``row_key`` tells texts apart that share an id.
    Documents without words have a null key and no labels.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, begins = shingles(utf8_values(part.column("text")))
            filled = begins[1:] > begins[:-1]
            starts = begins[:-1][filled]
            keys = [np.add.reduceat(values, starts) if len(starts) else values for values in (found, mixed(found + np.uint64(1)))]
            small = (found >> np.uint64(32)).astype(np.uint32)
            labels = np.zeros((len(starts), TREES, length), ">u4")
            for tree in range(TREES if len(starts) else 0):
                for place in range(length):
                    number = tree * LABEL_LENGTH + place
                    labels[:, tree, place] = np.minimum.reduceat(small * MULTIPLIERS[number] + OFFSETS[number], starts)
            packed = np.stack(keys, axis=1).tobytes() if len(starts) else b""
            rows = np.cumsum(filled) - 1
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("row_key"),
                pa.array([packed[16 * row:16 * row + 16] if some else None for row, some in zip(rows, filled)], pa.binary()),
                pa.array([[label.tobytes() for label in labels[row]] if some else None for row, some in zip(rows, filled)],
                         pa.list_(pa.binary()))], ["doc_id", "row_key", "text_key", "labels"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("row_key")).mapInArrow(
        signed, f"doc_id {id_type}, row_key long, text_key binary, labels array<binary>")


def shared_counts(found: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many shingles each pair of texts shares."""
    texts = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    _, column, times = np.unique(found, return_inverse=True, return_counts=True)
    common = times[column] > 1
    texts, column = texts[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    texts, column = texts[order], column[order]
    shared = np.zeros((len(begins) - 1,) * 2, np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, BLOCK_SHINGLES):
        low, high = np.searchsorted(column, [start, start + BLOCK_SHINGLES])
        held = np.zeros((len(begins) - 1, min(BLOCK_SHINGLES, int(column[high - 1]) - start + 1)), np.float32)
        held[texts[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared


def similar_pairs(texts: list[bytes], blocks: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of texts reach the threshold; of two blocks only pairs across them count."""
    found, begins = shingles(texts)
    sizes = np.diff(begins)
    shared = shared_counts(found, begins)
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    if blocks.min() != blocks.max():
        similar &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(similar, False)
    return similar


def compare_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Exact similarity inside groups: ``node``, its links there, and one linked text as ``near``.

    ``members`` has ``component``, ``low``, ``high``, ``block``, ``node``, ``text``.  Following
    ``near`` from text to text reaches everything that the group's links connect.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and any(row[name] != held[0][name] for name in ("component", "low", "high")):
                    yield from links(held)
                    held = []
                held.append(row)
        if held:
            yield from links(held)

    def links(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = [row for row, last in zip(rows, [None, *rows]) if last is None or row["node"] != last["node"]]
        nodes = np.array([row["node"] for row in rows])
        similar = similar_pairs([(row["text"] or "").encode() for row in rows], np.array([row["block"] for row in rows]), threshold)
        counts = similar.sum(axis=1)
        reached, edges = np.zeros(len(rows), bool), []
        for start in np.flatnonzero(counts).tolist():  # a spanning forest: at most one edge per text
            queue = [] if reached[start] else [start]
            reached[start] = True
            while queue:
                at = queue.pop()
                new = np.flatnonzero(similar[at] & ~reached)
                reached[new] = True
                edges += [(nodes[at], node) for node in nodes[new]]
                queue += new.tolist()
        linked = dict(((int(b), int(a)) for a, b in edges))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[some]), pa.array(counts[some]), pa.array([linked.get(int(node), int(node)) for node in nodes[some]], pa.int64())],
            ["node", "n_links", "near"])

    return (members.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node", "text")
            .mapInArrow(compared, "node long, n_links long, near long"))


def classified(docs: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Every row with its class: ``doc_id``, ``row_key``, ``n_links``, ``n_copies`` and ``first``.

    ``first`` is the ``(doc_id, row_key)`` of the class's row with the smallest id.
    Texts are numbered for the comparison, so those that share an id stay apart.
    """
    signed = stored(signatures(docs, prefix_length(threshold, recall)), "signatures")
    row = F.struct("doc_id", "row_key")
    keyed = signed.filter("text_key IS NOT NULL AND doc_id IS NOT NULL")
    texts = stored(keyed.groupBy("text_key").agg(F.min(row).alias("first"), F.count("*").alias("n_copies"), F.first("labels").alias("labels"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts")
    labels = texts.select("node", F.posexplode("labels").alias("tree", "label"))
    meeting = labels.groupBy("tree", "label").agg(F.min("node").alias("hub"), F.count("*").alias("size")).filter("size > 1")
    met = connected_components(labels.join(meeting, ["tree", "label"]).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    sizes = met.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("n_blocks"))
    members = (met.join(sizes, "component").join(texts.select("node", "first.*"), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
               .hint("merge").join(docs.select("doc_id", F.xxhash64("text").alias("row_key"), "text"), ["doc_id", "row_key"])
               .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
               .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "text"))
    compared = stored(compare_groups(members, threshold), "similar-texts")
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("near").alias("b")))
    heads = classes.join(texts.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("head"))
    known = (texts.select("text_key", "node", "first", "n_copies")
             .join(compared.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
             .join(classes.join(heads, "component"), "node", "left")
             .select("text_key", "n_copies", "n_links", F.coalesce("head", "first").alias("first")))
    return signed.select("doc_id", "row_key", "text_key").join(known, "text_key", "left").select(
        "doc_id", "row_key", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", row)).alias("first"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest id of the documents that links connect;
    ``n_links`` counts the other texts with a similarity of at least
    ``threshold``, copies of one text counting once; ``n_copies`` the documents
    with the same shingles, this one included.  Rows that repeat an id are
    documents of their own, each compared by its text.  Documents without words
    and rows without an id have no links and are their own class.
    """
    return classified(docs, threshold, recall).select("doc_id", F.col("first.doc_id").alias("class_id"), "n_links", "n_copies")


def one_of_each(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id stays.

    All columns stay.  Of rows that repeat both id and text one stays; rows without
    an id all stay.
    """
    kept = (classified(docs, threshold, recall).filter("doc_id = first.doc_id AND row_key = first.row_key")
            .select(F.col("doc_id").alias("kept_id"), F.col("row_key").alias("kept_key")).distinct())
    key = "row_key_of_near_duplicates"
    with_id = docs.filter("doc_id IS NOT NULL").withColumn(key, F.xxhash64("text"))
    return (with_id.join(kept, (with_id["doc_id"] == kept["kept_id"]) & (with_id[key] == kept["kept_key"]), "left_semi")
            .dropDuplicates(["doc_id", key]).drop(key)
            .unionAll(docs.filter("doc_id IS NULL")))
