"""Hard negatives: vectors of another label that are almost as close to an anchor as its positives.

Scores are exact integer inner products.  Components are rounded to integers and
made non-negative, and those of several candidates are packed into separate
fields of one wide integer.  Multiplying it by an anchor's component multiplies
all fields at once; after the last component every field holds one candidate's
product, and taking off what the shift added gives the score.

Anchors and rows meet in cells, each a block of anchors against a share of the
rows.  A cell keeps only the best rows of each anchor, so neither a common vector
nor a common label gathers in one task, and no pair is written that cannot be
among the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored

#: Steps per unit of a component.
SCALE = 256
#: Rounded components beyond this take no part: their products need not fit 64 bits.
LARGEST = 1 << 28
#: Bits of the wide integers: doubles hold integers of this length exactly, and multiply fastest.
INTEGER_BITS = 53
#: Most anchors of a block on average, and shares of the rows that each block meets.
BLOCK_ANCHORS, SHARES = 8192, 16
#: Anchors and rows multiplied at once.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1024, 2048
EVERYTHING = (-(1 << 63), (1 << 63) - 1)


def rounded_vectors(vectors: DataFrame, is_anchor: str) -> DataFrame:
    """``vec_id``, ``label``, ``is_anchor`` and ``components`` as packed 32-bit integers."""
    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False))
            values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
            usable = np.abs(values) <= LARGEST  # false for NaN, which nulls become
            faults = np.concatenate([[0], np.cumsum(~usable)])
            starts = np.concatenate([[0], ends[:-1]]).astype(int)
            packed = np.where(usable, values, 0).astype("<i4").tobytes()
            rows = pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in ("vec_id", "label", "is_anchor")),
                pa.array([packed[4 * start:4 * end] for start, end in zip(starts, ends)], pa.binary())],
                ["vec_id", "label", "is_anchor", "components"])
            yield rows.filter(pa.array(faults[ends] == faults[starts]))

    return (vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"), "embedding")
            .mapInArrow(rounded, "vec_id long, label long, is_anchor boolean, components binary"))


def matrix(rows: list[bytes], width: int = 0) -> np.ndarray:
    """Packed vectors as rows of a matrix; shorter ones end in zeros."""
    width = max(width, max(map(len, rows), default=0) // 4)
    return np.frombuffer(b"".join(row.ljust(4 * width, b"\0") for row in rows), "<i4").reshape(len(rows), width).astype(np.int64)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, several rows per multiplication."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    anchor_shift, row_shift = int(anchors.min()), int(rows.min())
    shifted_anchors, shifted = anchors - anchor_shift, rows - row_shift
    field = (anchors.shape[1] * int(shifted_anchors.max()) * int(shifted.max())).bit_length() or 1
    if field > INTEGER_BITS:
        return anchors @ rows.T  # no room for a second row, and 64-bit products are exact by themselves
    per_integer = INTEGER_BITS // field
    packed = np.zeros((-(-len(rows) // per_integer), rows.shape[1]))
    for place in range(per_integer):
        part = shifted[place::per_integer]
        packed[:len(part)] += part * float(1 << place * field)
    products = (shifted_anchors.astype(float) @ packed.T).astype(np.int64)
    found = np.empty((len(anchors), len(packed) * per_integer), np.int64)
    for place in range(per_integer):
        found[:, place::per_integer] = (products >> place * field) & ((1 << field) - 1)
    return found[:, :len(rows)] + row_shift * shifted_anchors.sum(axis=1)[:, None] + anchor_shift * rows.sum(axis=1)


class Cell:
    """Anchors with their searches, each of which keeps the best rows with a score in its range."""

    def __init__(self, anchors: list[dict], keep: int, same_label: bool):
        self.rows = np.array([anchor["row"] for anchor in anchors])
        self.labels = np.array([anchor["label"] for anchor in anchors])
        self.vectors = matrix([anchor["components"] for anchor in anchors])
        self.searches = max(len(anchor["lows"]) for anchor in anchors)
        self.lows = np.array([anchor["lows"] + [1] * (self.searches - len(anchor["lows"])) for anchor in anchors])
        self.highs = np.array([anchor["highs"] + [0] * (self.searches - len(anchor["highs"])) for anchor in anchors])
        self.keep, self.same_label = keep, same_label
        self.best = (np.zeros(0, np.int64),) * 3
        self.seen = 0

    def add(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, components: list[bytes]) -> None:
        """Look at more rows, in ascending order of their ids.

        Few rows are taken at first, then more and more: once a search is full,
        only better rows enter it, so few are kept that a later one replaces.
        """
        start = 0
        while start < len(rows):
            end = start + min(max(self.seen, 16), ROWS_AT_ONCE)
            part = slice(start, end)
            vectors = matrix(components[part], self.vectors.shape[1])
            found = [self.best]
            for first in range(0, len(self.rows), ANCHORS_AT_ONCE):
                found += self.hits(slice(first, first + ANCHORS_AT_ONCE), vectors, rows[part], ids[part], labels[part])
            if len(found) > 1:
                self.keep_best(*map(np.concatenate, zip(*found)))
            self.seen += len(vectors)
            start = end

    def hits(self, anchors: slice, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        mine = self.vectors[anchors]
        score = scores(np.pad(mine, ((0, 0), (0, vectors.shape[1] - mine.shape[1]))), vectors)
        eligible = ((self.labels[anchors, None] == labels) == self.same_label) & (self.rows[anchors, None] != rows)
        for search in range(self.searches):
            low, high = self.lows[anchors, search, None], self.highs[anchors, search, None]
            anchor, row = np.nonzero(eligible & (score >= low) & (score <= high))
            if len(row):
                yield (anchor + anchors.start) * self.searches + search, score[anchor, row], ids[row]

    def keep_best(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        full = place == self.keep - 1
        # Later rows have larger ids, so they must beat the last one kept.
        self.lows.ravel()[search[full]] = score[full] + 1
        self.best = tuple(values[place < self.keep] for values in (search, score, ids))

    def result(self) -> pa.RecordBatch:
        search, score, ids = self.best
        return pa.RecordBatch.from_arrays(
            [pa.array(self.rows[search // self.searches]), pa.array((search % self.searches).astype(np.int32)), pa.array(score), pa.array(ids)],
            ["row", "search", "score", "found_id"])


def best_rows(searches: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """For each search the ``keep`` best rows of the same label, or of other ones.

    ``searches`` has ``row``, ``label`` and ``components`` of an anchor, and in
    ``lows`` and ``highs`` the score range of each of its searches.  The result has
    ``row``, ``search`` (its place), ``score``, ``found_id`` and ``rank``.
    """
    blocks = searches.count() // BLOCK_ANCHORS + 1
    # Rows that only meet anchors of their label need no others in their cell.
    side = F.col("label") if same_label else F.lit(0).cast("long")
    names = ["side", "block", "share", "vec_id", "row", "label", "components", "lows", "highs"]
    asked = searches.withColumns({
        "side": side, "vec_id": F.lit(None).cast("long"), "block": F.pmod(F.xxhash64("row"), F.lit(blocks)),
        "share": F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))})
    offered = rows.withColumns({
        "side": side, "share": F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int"),
        "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))),
        **{name: F.lit(None).cast("array<long>") for name in ("lows", "highs")}})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, anchors, cell = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in ("side", "block", "share")], axis=1)
            bounds = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *bounds], [*bounds, len(keys)]):
                if now != tuple(keys[start]):
                    if cell:
                        yield cell.result()
                    now, anchors, cell = tuple(keys[start]), [], None
                part = batch.slice(start, end - start)
                asking = pc.is_null(part.column("vec_id"))
                anchors += part.filter(asking).to_pylist()
                part = part.filter(pc.invert(asking))
                if part.num_rows and anchors:
                    cell = cell or Cell(anchors, keep, same_label)
                    cell.add(*(part.column(name).to_numpy() for name in ("row", "vec_id", "label")), part.column("components").to_pylist())
        if cell:
            yield cell.result()

    cell = ["side", "block", "share"]
    best = (asked.select(names).unionAll(offered.select(names)).repartition(*cell)
            .sortWithinPartitions(*cell, F.col("vec_id").asc_nulls_first())
            .mapInArrow(searched, "row long, search int, score long, found_id long"))
    order = Window.partitionBy("row", "search").orderBy(F.desc("score"), "found_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """The hard negatives of every anchor and positive, best first.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is the
    SQL condition that picks the anchors.  An anchor's positives are the other
    rows of its label with the highest scores.  Its negatives for one of them are
    the best rows of other labels whose score is between ``lowest`` and
    ``highest`` percent of the positive's.  Equal scores are ordered by ``vec_id``.

    Rows without id, label or vector, and those with a component that is null, not
    finite or above a million, take no part.  Short vectors count as ending in
    zeros.  Rows that repeat an id are rows of their own: each is an anchor, and
    each can be found.
    """
    known = stored(rounded_vectors(vectors, is_anchor).withColumn("row", F.monotonically_increasing_id()), "rounded-vectors")
    rows = known.select("row", "vec_id", "label", "components")
    anchors = known.filter("is_anchor").select("row", "vec_id", "label", "components")
    nearest = anchors.drop("vec_id").withColumns(dict(zip(("lows", "highs"), (F.array(F.lit(end).cast("long")) for end in EVERYTHING))))
    # A range below zero is empty: its upper end would be the lower one.
    found = stored(best_rows(nearest, rows, positives, True).filter("score >= 0"), "positives")
    ranges = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("of")).select(
        F.col("row").alias("of_row"), F.expr(f"transform(of, one -> ({lowest} * one.score + 99) div 100)").alias("lows"),
        F.expr(f"transform(of, one -> {highest} * one.score div 100)").alias("highs"))
    searches = anchors.drop("vec_id").join(ranges, F.col("row") == F.col("of_row")).drop("of_row")
    harder = best_rows(searches, rows, negatives, False).withColumnsRenamed({"score": "negative_score", "found_id": "negative_id"})
    of = found.select("row", (F.col("rank") - 1).alias("search"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (harder.join(of, ["row", "search"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
