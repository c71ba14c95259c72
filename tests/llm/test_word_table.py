"""Encoding by distinct words and decoding by pieces against the tokenizer on whole texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm import corpus, queries
from roadlens.llm.word_table import decode_ids, encode_texts, packed, text_ids, unpacked
from tests.llm.rows import ODD_TEXTS, documents
from tests.support import data_dir


def plain_round_trip(path, texts):
    tokenizer = Tokenizer.from_file(path)
    for number, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield number, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_equal_the_tokenizers(spark, folder):
    texts = [tuple(row) for row in corpus.documents(spark, data_dir(folder)).select("doc_id", "text").collect()]
    expected = Counter((number, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
                       for number, ids, text in plain_round_trip(queries.tokenizer_file("word_bpe_49k.json"), texts))
    assert Counter(map(tuple, queries.encoded_and_decoded(spark, data_dir(folder)).collect())) == expected


def test_odd_rows_over_small_parts(spark):
    # Made up: control strings and marks inside and between words.
    texts = [*ODD_TEXTS, (30, "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>"), (31, "THE the The,the."), (32, "Å é  x y İ")]
    path = queries.tokenizer_file("word_bpe_49k.json")
    docs = documents(spark, texts, part="1", ids="'x'", bucket="2")
    found = decode_ids(encode_texts(docs, path, part_bytes=40), path).collect()
    assert Counter((row["doc_id"], bytes(row["ids"]), row["text"]) for row in found) == Counter(plain_round_trip(path, texts))
    assert encode_texts(documents(spark, []), path).count() == 0
    assert decode_ids(encode_texts(documents(spark, []), path), path).count() == 0


def test_unknown_ids_have_no_piece(spark):
    path = queries.tokenizer_file("word_bpe_49k.json")
    encoded = spark.createDataFrame([(1, np.array([320, 60_000, 343], "<u4").tobytes())], "doc_id long, ids binary")
    assert decode_ids(encoded, path).first()["text"] == Tokenizer.from_file(path).decode([320, 60_000, 343])


def test_changed_documents_are_noticed():
    texts = {"word_sum": 5, "numbers": packed(np.zeros(1)), "sizes": packed(np.ones(1))}
    with pytest.raises(RuntimeError, match="changed"):
        text_ids([], texts)


def test_numbers_survive_packing():
    values = np.array([0, 1, 255, 256, 70_000, (1 << 32) - 1])
    assert unpacked(packed(values)).tolist() == values.tolist()
    assert unpacked(packed(values[:0])).tolist() == []
