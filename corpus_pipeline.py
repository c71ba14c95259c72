"""From raw documents to token files: clean, deduplicate, decontaminate, mix, encode.

Each stage takes what the stage before kept, written as Parquet and read again,
so a lost executor never costs more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import corpus, queries
from roadlens.llm.line_quality import clean_documents
from roadlens.llm.near_duplicates import one_of_each
from roadlens.llm.phrase_index import clean_of_benchmarks
from roadlens.llm.source_mixing import mixed_documents


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are mostly bad lines or repeat themselves."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item."""
    return clean_of_benchmarks(docs, corpus.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's weight asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and report what they hold."""
    return queries.file_report(docs)


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("benchmark decontamination", decontaminate),
          ("source mix", mix_sources), ("token files", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = corpus.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
