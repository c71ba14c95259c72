"""How text filters overlap: what each one removes in every order they could run in.

Filters are applied one after the other, so what one removes depends on those
before it.  A document is judged once by every filter.  Which of them it fails,
its mask, decides what happens to it at each step of each order, and all of that
is written into the 64-bit fields of one wide integer per mask.  Counting a
document is then one addition, whatever the number of orders: the integers of a
part of the corpus are summed, each once per document, and the fields of the sum
are read off at the end.  No count of documents reaches 64 bits, so a field never
runs over into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored, text_slices, utf8_values

#: A: few words, B: repetitive, C: many capitals, D: markup characters, E: copy of an earlier text.
FILTERS = "ABCDE"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a UTF-8 character; the others are one per code point.
CONTINUATION = bytes(range(0x80, 0xC0))
MARKUP = re.compile(rb"[#$%&*|]")
#: What a step can do to a document, in the order of the fields.
OUTCOMES = ("kept", "removed", "redundant")


def failed_by_itself(text: bytes) -> int:
    """The filters that need only the text, A to D, as the bits of a mask."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
             100 * capitals > 5 * len(text.translate(None, CONTINUATION)), MARKUP.search(text) is not None)
    return sum(failed << place for place, failed in enumerate(fails))


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` of filters A to D and ``text_key``, a digest of the text."""
    def masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = utf8_values(batch.column("text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array([failed_by_itself(text) for text in texts], pa.int32()),
                pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())], ["doc_id", "part", "mask", "text_key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
            .mapInArrow(masks, f"doc_id {id_type}, part string, mask int, text_key binary"))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail the same filters: ``mask``, ``good``, ``toxic``, ``documents``.

    Filter E needs the whole table.  The smallest id of every text is found
    first; joined on text and id, it matches only the rows that are no copy, so
    a text with very many copies never gathers in one task.
    """
    found = stored(judged(docs), "filter-masks")
    firsts = found.groupBy("text_key").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("text_key", "first_key")
    verdicts = (labels.groupBy(F.col("doc_id").alias("labelled_id"))
                .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    is_copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return (found.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("text_key") == F.col("first_key")), "left")
            .join(verdicts, F.col("doc_id") == F.col("labelled_id"), "left")
            .groupBy("part", F.when(is_copy, F.col("mask") + (1 << FILTERS.index("E"))).otherwise(F.col("mask")).alias("mask"),
                     F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
            .agg(F.count("*").alias("documents")))


@lru_cache(maxsize=1)
def steps() -> tuple[list[str], np.ndarray]:
    """All orders of the filters, and the filter at each step of each order."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    return orders, np.array([[FILTERS.index(name) for name in order] for order in orders])


@lru_cache(maxsize=1)
def outcome_integers() -> list[int]:
    """For every mask the wide integer whose fields say what each step does to such a document."""
    _, filters = steps()
    integers = []
    for mask in range(1 << len(FILTERS)):
        fails = (mask >> filters) & 1
        gone = np.cumsum(fails, axis=1)
        outcomes = np.stack([gone == 0, (fails == 1) & (gone == 1), (fails == 1) & (gone > 1)])
        integers.append(int.from_bytes(outcomes.astype("<i8").tobytes(), "little"))
    return integers


def fields(total: int) -> dict[str, np.ndarray]:
    """The counts inside a sum of outcome integers, per outcome one for each order and step."""
    shape = (len(OUTCOMES), *steps()[1].shape)
    counts = np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<i8").reshape(shape)
    return dict(zip(OUTCOMES, counts))


def audit_part(counts: pa.Table) -> pa.Table:
    """The audit of one part from its mask counts, at most four rows per mask."""
    orders, filters = steps()
    integers = outcome_integers()
    everyone = good = toxic = 0
    alone = np.zeros(len(FILTERS), np.int64)
    for row in counts.to_pylist():
        documents = row["documents"] * integers[row["mask"]]
        everyone += documents
        good += documents * row["good"]
        toxic += documents * row["toxic"]
        alone += row["documents"] * (row["mask"] == 1 << np.arange(len(FILTERS)))
    found = fields(everyone)
    shares = np.bincount(filters.ravel(), found["removed"].ravel(), len(FILTERS)).astype(np.int64)
    columns = {**found, "unique_fails": alone[filters], "good_lost": fields(good)["removed"],
               "toxic_lost": fields(toxic)["removed"], "shapley": shares[filters]}
    return pa.table({
        "part": pa.array([counts.column("part")[0].as_py()] * filters.size, pa.string()),
        "filter_order": pa.array(np.repeat(orders, len(FILTERS)), pa.string()),
        "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders)), pa.int32()),
        **{name: pa.array(values.ravel(), pa.int64()) for name, values in columns.items()}})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step, with what the step's filter does there.

    ``kept`` documents pass this and all earlier filters; ``removed`` ones fail
    here first; ``redundant`` ones fail here but were gone already.
    ``unique_fails`` fail this filter only.  ``good_lost`` and ``toxic_lost`` are
    removed documents with those labels.  ``shapley`` sums what the filter removes
    over all orders; divided by their number it is the filter's fair share.

    Null texts count as empty, null sources as the empty name.  Equal texts are
    copies of the one with the smallest id; rows that share that id are no copies
    of each other, and rows without an id are none and have none.  A document has
    a label if any of its label rows says so.  An empty table gives no rows.
    """
    counted = ", ".join(f"{name} long" for name in (*OUTCOMES, "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return mask_counts(docs, labels).groupBy("part").applyInArrow(
        audit_part, f"part string, filter_order string, step int, {counted}")
