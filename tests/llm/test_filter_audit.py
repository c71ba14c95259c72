"""The filter audit against applying the filters one after the other."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from roadlens.llm import corpus, queries
from roadlens.llm.corpus import LABELS
from roadlens.llm.filter_audit import audit_filters, fields, outcome_integers
from tests.llm.rows import documents
from tests.support import data_dir

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_audit(docs, labels):
    """All orders applied to ``(doc_id, source, text)`` rows."""
    good = {number for number, quality, _ in labels if quality == 1} - {None}
    toxic = {number for number, _, flag in labels if flag == 1} - {None}
    first = {}
    for number, _, text in docs:
        if number is not None:
            first[text or ""] = min(number, first.get(text or "", number))
    parts = defaultdict(list)
    for number, source, text in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": number is not None and number > first[text]}
        parts[source or ""].append((number, {name for name, failed in fails.items() if failed}))
    found = {}
    for part, rows in parts.items():
        shares = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                kept = [row for row in left if name not in row[1]]
                shares[name] += len(gone)
                found[part, order, step] = [
                    len(kept), len(gone), sum(name in row[1] for row in rows) - len(gone), sum(row[1] == {name} for row in rows),
                    sum(row[0] in good for row in gone), sum(row[0] in toxic for row in gone)]
                left = kept
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                found[part, order, step].append(shares[name])
    return found


def as_found(rows):
    return {(row["part"], row["filter_order"], row["step"]): [row[name] for name in COUNTS] for row in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_filtering_in_every_order(spark, folder):
    root = data_dir(folder)
    docs = [tuple(row) for row in corpus.documents(spark, root).select("doc_id", "source", "text").collect()]
    labels = [tuple(row) for row in corpus.labels(spark, root).collect()]
    rows = queries.filter_interactions(spark, root).collect()
    assert len(rows) == 600 * len({source or "" for _, source, _ in docs})
    assert as_found(rows) == plain_audit(docs, labels)


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, 1, None), (None, 1, 1)], LABELS)
    docs = documents(spark, part="1", mask="'x'", good="2", text_key="3")
    expected = plain_audit([tuple(row) for row in docs.select("doc_id", "source", "text").collect()], [tuple(row) for row in labels.collect()])
    assert as_found(audit_filters(docs, labels).collect()) == expected
    assert audit_filters(documents(spark, []), labels).count() == 0
    assert audit_filters(docs, labels.limit(0)).filter("good_lost + toxic_lost > 0").count() == 0


def test_fields_do_not_run_over():
    most = (1 << 62) - 1
    total = sum(most * integer for integer in outcome_integers()[:2])
    assert fields(total)["kept"].max() == 2 * most
    assert (fields(total)["removed"] == most).sum() == 120
