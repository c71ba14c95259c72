"""Suffix arrays against plain sorting, and repeated strings against a search of all windows."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import corpus, queries, repeated_text
from roadlens.llm.repeated_text import remove_repeats
from roadlens.llm.suffix_arrays import common_prefixes, suffix_array
from tests.llm.rows import ODD_TEXTS, documents
from tests.support import data_dir


@settings(max_examples=200, deadline=None)
@given(st.one_of(st.binary(min_size=1, max_size=80), st.text("ab", min_size=1, max_size=80).map(str.encode)))
def test_suffix_array_and_prefixes(text):
    order = sorted(range(len(text)), key=lambda at: text[at:])
    data = np.frombuffer(text, np.uint8)
    assert suffix_array(data).tolist() == order
    neighbour, shared = common_prefixes(data, np.array(order, np.int32), len(text))
    for one, other in zip(order, order[1:]):
        same = next((at for at in range(len(text)) if text[one + at:one + at + 1] != text[other + at:other + at + 1]
                     or max(one, other) + at >= len(text)), 0)
        assert (neighbour[other], shared[other]) == (one, same)


def plain_removal(texts, window=200):
    encoded = [(text or "").encode() for _, text in texts]
    times = Counter(text[at:at + window] for text in encoded for at in range(len(text) - window + 1))
    for (number, _), text in zip(texts, encoded):
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if times[text[at:at + window]] > 1:
                gone[at:at + window] = b"\1" * window
        kept = bytes(byte for byte, out in zip(text, gone) if not out)
        runs = sum(1 for at, out in enumerate(gone) if out and not (at and gone[at - 1]))
        yield number, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_removal_equals_plain_search(spark, folder):
    texts = [tuple(row) for row in corpus.documents(spark, data_dir(folder)).select("doc_id", "text").collect()]
    found = [tuple(row) for row in queries.repeated_text(spark, data_dir(folder)).collect()]
    assert sorted(found) == sorted(plain_removal(texts))
    assert any(row[2] for row in found)


def test_removal_of_odd_rows_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 3000)
    shared = "".join(f"{n * n:x}" for n in range(300))
    texts = [*((number, text) for number, text in ODD_TEXTS if number != 9), (30, "ab" * 400), (31, shared), (32, f"é{shared[:199]}"), (33, f"é{shared[50:250]}"),
             *((100 + n, shared[:260 + n % 7] + str(n) * 30 + shared[300:520]) for n in range(60))]
    found = remove_repeats(documents(spark, texts, key="1", content="2", spans="3")).drop("kept").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_removal(texts)))
    assert remove_repeats(documents(spark, [])).count() == 0
