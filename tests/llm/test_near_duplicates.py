"""Near duplicates against a comparison of all pairs."""

import random

import pytest

from roadlens.llm import corpus, queries
from roadlens.llm.components import connected_components
from roadlens.llm.near_duplicates import near_duplicates, one_of_each, prefix_length
from tests.llm.rows import ODD_TEXTS, documents
from tests.support import data_dir


def shingle_set(text):
    words = [word for word in (text or "").encode().split()]
    return frozenset(tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))) if words else frozenset()


def plain_classes(texts):
    """Class and links of each document, from all pairs."""
    sets = {number: shingle_set(text) for number, text in texts}
    distinct = {}
    for number, found in sorted(sets.items()):
        if found:
            distinct.setdefault(found, number)
    nodes, root = list(distinct.items()), {number: number for number in sets}

    def top(number):
        while root[number] != number:
            number = root[number]
        return number

    links = dict.fromkeys(distinct.values(), 0)
    for at, (one, a) in enumerate(nodes):
        for other, b in nodes[:at]:
            if len(one) >= 0.8 * len(other) and len(other) >= 0.8 * len(one) and len(one & other) >= 0.8 * len(one | other):
                links[a] += 1
                links[b] += 1
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {number: (top(distinct[found]), links[distinct[found]]) if found else (number, 0) for number, found in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_classes_equal_all_pairs(spark, folder):
    texts = [tuple(row) for row in corpus.documents(spark, data_dir(folder)).select("doc_id", "text").collect()]
    found = {row["doc_id"]: (row["class_id"], row["n_links"]) for row in queries.near_duplicate_classes(spark, data_dir(folder)).collect()}
    expected = plain_classes(texts)
    assert len(found) == len(texts)
    links = sum(links for _, links in expected.values())
    missed = links - sum(links for _, links in found.values())
    assert 0 <= missed <= 0.01 * links
    assert sum(found[number] != expected[number] for number in expected) <= 2 * missed


def test_large_group_over_several_blocks(spark):
    random.seed(4)
    words = [f"w{n}" for n in range(60)]
    texts = [(number, " ".join([*words, f"end{number % 650}"])) for number in range(700)]
    found = near_duplicates(documents(spark, texts)).collect()
    assert {(row["class_id"], row["n_links"]) for row in found} == {(0, 649)}
    assert sum(row["n_copies"] == 2 for row in found) == 100
    assert [row["doc_id"] for row in one_of_each(documents(spark, texts)).collect()] == [0]


def test_odd_rows(spark):
    docs = documents(spark, node="1", component="2", text_key="3")
    found = near_duplicates(docs).collect()
    assert len(found) == len(ODD_TEXTS)
    assert {row["doc_id"]: row["class_id"] for row in found} == {
        number: 1 if number == 7 else number for number, _ in ODD_TEXTS}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"] or 0 for row in kept.collect())) == [0, 1, 2, 3, 4, 5, 6, 8, 8, 9, 10, 11]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_texts_that_share_an_id_are_kept_apart(spark):
    one, other = "a text of its own under the first id", "another text that two ids have in common"
    docs = documents(spark, [(1, one), (1, other), (2, other), (3, f"{other} again"), (3, other)])
    assert sorted((row["doc_id"], row["text"]) for row in one_of_each(docs, threshold=0.75).collect()) == [(1, one), (1, other)]
    assert {(row["class_id"], row["n_copies"]) for row in near_duplicates(docs, threshold=0.75).collect()} == {(1, 1), (1, 3)}


def test_prefix_is_shortened_until_the_recall_is_met():
    assert prefix_length(0.8, 0.995) == 5
    assert prefix_length(0.95, 0.995) == 8


def test_components_of_a_path_and_a_star(spark):
    path = [(number, number + 1) for number in range(100, 140)]
    random.Random(1).shuffle(path)
    links = spark.createDataFrame([*path, *((7, number) for number in range(8, 40)), (200, 200)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 40), 7)}
