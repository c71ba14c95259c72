"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
import pytest

from roadlens.llm import corpus
from roadlens.llm.corpus import EMBEDDINGS
from roadlens.llm.hard_negatives import hard_negatives, scores
from tests.support import data_dir


def plain_negatives(rows, every, positives=5, negatives=10):
    usable = [(number, [math.floor(256 * x) for x in vector], label) for number, vector, label in rows
              if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    for at, (anchor, vector, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), number, its) for place, (number, other, its) in enumerate(usable) if place != at)
        for minus, positive, _ in [one for one in scored if one[2] == label][:positives]:
            close = [one for one in scored if one[2] != label and -30 * minus <= -100 * one[0] <= -90 * minus]
            for rank, (lost, negative, _) in enumerate(close[:negatives], 1):
                yield anchor, positive, rank, negative, -minus, -lost


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_negatives_equal_all_comparisons(spark, folder):
    vectors = corpus.embeddings(spark, data_dir(folder))
    expected = sorted(plain_negatives([tuple(row) for row in vectors.collect()], 20))
    assert expected and sorted(map(tuple, hard_negatives(vectors, "vec_id % 20 = 0").collect())) == expected


def test_ties_copies_and_odd_rows(spark):
    random.seed(3)
    common = [0.5, -0.25, 0.125]
    rows = [(number, common if number % 3 else [random.uniform(-1, 1) for _ in range(3)], number % 2) for number in range(400)]
    rows += [(400, None, 1), (401, [0.5, None, 0.5], 1), (402, [0.5, float("nan"), 0.5], 0), (403, [float("inf"), 0.0, 0.0], 0),
             (404, common, None), (405, [0.5], 1), (406, [], 0), (407, [900.0, -70000.5, 0.25], 1), (100, common, 1), (100, common, 0)]
    vectors = spark.createDataFrame(rows, EMBEDDINGS).selectExpr("*", "1 AS row", "'x' AS side", "2 AS components")
    found = sorted(map(tuple, hard_negatives(vectors, "vec_id % 50 = 0").collect()))
    assert found == sorted(plain_negatives(rows, 50))
    assert hard_negatives(vectors.filter("vec_id < 0"), "vec_id % 50 = 0").count() == 0
    assert hard_negatives(vectors, "vec_id IS NULL").count() == 0


@pytest.mark.parametrize("largest", [0, 1, 255, 100_000, 1 << 28])
def test_packed_products_are_exact(largest):
    random_numbers = np.random.default_rng(1)
    anchors, rows = (random_numbers.integers(-largest, largest + 1, (count, 24)) for count in (7, 11))
    assert (scores(anchors, rows) == anchors @ rows.T).all()
