"""The corpus jobs applied to a folder of tables, as ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import corpus
from roadlens.llm.filter_audit import audit_filters
from roadlens.llm.license_scan import license_notices
from roadlens.llm.line_quality import judge_documents
from roadlens.llm.near_duplicates import near_duplicates
from roadlens.llm.phrase_index import contamination
from roadlens.llm.repeated_text import remove_repeats
from roadlens.llm.source_mixing import mix
from roadlens.llm.token_counts import token_counts
from roadlens.llm.token_files import read_token_files, write_token_files
from roadlens.llm.word_table import decode_ids, encode_texts


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(corpus.documents(spark, root)).drop("clean_text")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items."""
    return contamination(corpus.documents(spark, root), corpus.benchmark(spark, root))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return license_notices(corpus.documents(spark, root))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class, links and copies of every document among texts that share 80 % of their shingles."""
    return near_duplicates(corpus.documents(spark, root))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur again."""
    return remove_repeats(corpus.documents(spark, root)).drop("kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix(corpus.documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 4096-token context."""
    return token_counts(corpus.documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to token files and report what they hold."""
    return file_report(corpus.documents(spark, root))


def file_report(docs: DataFrame) -> DataFrame:
    folder = write_token_files(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    return audit_filters(corpus.documents(spark, root), corpus.labels(spark, root))


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    path = tokenizer_file("word_bpe_49k.json")
    return decode_ids(encode_texts(corpus.documents(spark, root), path), path).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
