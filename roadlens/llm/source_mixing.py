"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget from its weight.  Whole passes over the source
come first; what is left of the budget is filled with documents in the order of
exponential keys divided by their quality weight, so better documents are more
likely to get the extra copy.  The keys are drawn from the document's id and the
seed, so reruns agree.

Running totals are taken inside the partitions of a range-sorted table of ids
and sizes and offset by the totals of the partitions before, so no task holds a
whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)


def n_words() -> Column:
    """Words of ``text``: runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def prose_quality() -> Column:
    """A weight in (0, 1] that falls with the share of mark-up symbols in the text."""
    symbols = F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0))
    return 1 / (1 + 10 * symbols / (F.length(F.coalesce("text", F.lit(""))) + 1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Word budgets per source: ``source``, ``source_size``, ``target``.

    Together the sources get ``share`` times all words, by weight.  A target
    stops at ``max_epochs`` times its source; the excess goes to the others by
    weight.  Sources are taken in the order in which they reach their stop.
    ``level`` is the budget per unit of weight if all sources before have
    stopped; it holds from the first source that does not reach its own stop.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_stop = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    after = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    listed = F.array(*(F.lit(float(weight)) for weight in weights))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", max_epochs * F.col("source_size"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("open_level", F.min_by("level", F.when(F.col("level") <= F.col("fills_at"), F.row_number().over(by_stop))).over(whole))
        .select("source", "source_size",
                F.coalesce(F.least("most", F.col("weight") * F.col("open_level")), "most").alias("target"))
    )


def mix(docs: DataFrame, quality: Column | None = None, seed: int = 17, **targets) -> DataFrame:
    """One row per document: ``size``, its source's ``source_size`` and ``target``, and ``copies``, ``taken``.

    ``copies`` says how often the mix takes the document, ``taken`` how many
    words that is.  A document joins the last, partial pass if at least half of
    it fits the rest of the budget, so a source ends within half a document of
    its target.  Null sources form one source; documents without words cost
    nothing and take part in the whole passes only.  The result does not depend
    on the order of the rows, not even where they share an id.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 1) / F.lit(float(2**53 + 1))
    # Range-sorted once and stored: the partition numbers must not change between the two uses.
    ranked = stored(
        docs.select("doc_id", "source", n_words().alias("size"),
                    (-F.log(draw) / F.greatest(prose_quality() if quality is None else quality, F.lit(1e-6))).alias("key"))
        .repartitionByRange("source", "key", "doc_id", "size")
        .withColumn("part", F.spark_partition_id()), "mix-order")
    parts = ranked.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("ahead", F.coalesce(F.sum("part_size").over(ahead), F.lit(0)))
    budgets = source_targets(ranked, **targets)
    keyed = parts.join(budgets, parts["source"].eqNullSafe(budgets["source"])).select(
        parts["source"].alias("in_source"), F.col("part").alias("in_part"), "ahead", "source_size", "target")
    inside = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    return (
        ranked.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(keyed, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("in_source")))
        .withColumn("rest", F.col("target") - passes * F.col("source_size"))
        .withColumn("copies", (passes + ((F.col("size") > 0) & (F.col("ahead") + F.col("before") + F.col("size") / 2 <= F.col("rest")))
                               .cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, all columns kept.

    Rows that share an id also share its number of copies.
    """
    taken = mix(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(taken, F.col("doc.doc_id").eqNullSafe(taken["doc_id"]))
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*"))
