"""Line quality, token counts, phrase search, mixing and token files against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlens.llm import corpus, phrase_index, queries
from roadlens.llm.line_quality import LineRules, clean_documents, judge, judge_documents
from roadlens.llm.phrase_index import build_index, clean_of_benchmarks, contamination, find_phrases
from roadlens.llm.source_mixing import mix, mixed_documents
from roadlens.llm.token_counts import token_counts
from roadlens.llm.token_files import canonical_codes, code_lengths, decoding_table, pack, read_token_files, unpack, write_token_files
from tests.llm.rows import ODD_TEXTS, documents
from tests.support import data_dir

SMALL, ODD = data_dir("sf0.001"), data_dir("odd")


def by_text(rows, texts=ODD_TEXTS):
    """Pair result rows with input rows of the same id, where ids are unique."""
    counts = Counter(number for number, _ in texts)
    found = {row["doc_id"]: row for row in rows}
    return [(text, found[number]) for number, text in texts if counts[number] == 1]


# Line quality

def test_line_quality_counts(spark):
    rows = judge_documents(documents(spark, kept="1", n_words="'clash'")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for text, row in by_text(rows):
        words = re.findall(r"[^ \t-\r]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + i for at, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for i in range(3)}
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum((text or "").count(mark) for mark in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    # Made up: prose with a menu and a footer, and a page that is mostly menu.
    prose = "\n".join(" ".join(f"word{n}of{line}" for n in range(12)) + "." for line in range(8))
    page = f"Home | News | Sport | Contact\n{prose}\nAll rights reserved."
    menu = "\n".join(f"Home | Page {n} | Next | Contact us | Login | Help desk | Search" for n in range(20))
    kept = clean_documents(documents(spark, [(1, page), (2, menu), (3, prose), (4, None)])).collect()
    assert {row["doc_id"]: row["text"] for row in kept} == {1: prose, 3: prose}
    assert all(row["n_chars"] == len(prose) for row in kept)


def test_quality_of_empty_table(spark):
    assert judge_documents(documents(spark, [])).count() == 0
    assert judge(b"", LineRules())[0][-1] is False


# Token counts

@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_token_counts_equal_the_model(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    docs = corpus.documents(spark, folder)
    expected = sorted((row["doc_id"], len((row["text"] or "").encode()), len(model.encode(row["text"] or ""))) for row in docs.collect())
    found = queries.document_token_counts(spark, folder).collect()
    assert sorted((row["doc_id"], row["n_bytes"], row["n_tokens"]) for row in found) == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 4096) for row in found)


def test_token_counts_of_odd_rows(spark):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts(documents(spark, part="7", pieces="'x'"), path).collect()
    expected = Counter((number, len((text or "").encode()), len(model.encode(text or ""))) for number, text in ODD_TEXTS)
    assert Counter((row["doc_id"], row["n_bytes"], row["n_tokens"]) for row in found) == expected
    assert token_counts(documents(spark, []), path).count() == 0


# Phrases

def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(texts, items, length=10):
    windows = [(str(item), found[at:at + length]) for item, text in items if (found := plain_words(text))
               for at in range(max(1, len(found) - length + 1))]
    for number, text in texts:
        found, hit, names = plain_words(text), set(), set()
        joined = f" {' '.join(found)} "
        for item, window in windows:
            if f" {' '.join(window)} " in joined:
                names.add(item)
                hit |= {at + i for at in range(len(found)) if found[at:at + len(window)] == window for i in range(len(window))}
        yield number, len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_contamination_equals_plain_search(spark, folder):
    texts = [tuple(row) for row in corpus.documents(spark, folder).select("doc_id", "text").collect()]
    items = [tuple(row) for row in corpus.benchmark(spark, folder).select("item_id", "text").collect()]
    found = [tuple(row) for row in queries.benchmark_overlap(spark, folder).collect()]
    assert sorted(found) == sorted(plain_contamination(texts, items))
    assert any(row[-1] for row in found)


def test_contamination_of_odd_rows(spark):
    texts = [*ODD_TEXTS, (20, "x y. X, y! x y x y z"), (21, "bridge"), (22, "held the")]
    items = [(1, "x Y x"), (2, None), (3, "..."), (10, "THE RIVER rose, over night; nobody had seen it coming the bridge"), (2, "bridge held")]
    phrases = spark.createDataFrame(items, corpus.BENCHMARK)
    found = contamination(documents(spark, texts, part="1", row="2"), phrases).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_contamination(texts, items)))
    assert {row["doc_id"] for row in clean_of_benchmarks(documents(spark, texts), phrases).collect()} == {2, 3, 4, 5, 6, 8, 9, 10, 11, 21, 22, None}
    assert contamination(documents(spark, []), phrases).count() == 0
    assert not contamination(documents(spark), phrases.limit(0)).filter("contaminated").count()


def test_index_row_groups_stay_small(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "PART_BYTES", 50_000)
    monkeypatch.setattr(phrase_index, "GROUP_BYTES", 400_000)
    texts = [(number, " ".join(f"w{number * 7919 + i}" for i in range(6000))) for number in range(40)]
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in build_index(documents(spark, texts).coalesce(1)).inputFiles()]
    assert sum(file.num_rows for file in files) == 40
    assert max(file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)) < 10


def test_proximity_matches(spark):
    docs = documents(spark, [(1, "one two filler three"), (2, "one two three"), (3, "one filler filler filler two three")]).coalesce(1)
    phrase = spark.createDataFrame([(1, "one two three")], corpus.BENCHMARK)
    index = build_index(docs)
    assert [row["row"] for row in find_phrases(index, phrase).select("row").collect()] == [1]
    assert sorted(row["row"] for row in find_phrases(index, phrase, slack=1).select("row").collect()) == [0, 1]


def test_proximity_matches_stay_inside_a_document(spark):
    docs = documents(spark, [(1, "one two"), (2, "three four"), (3, "two one three")]).coalesce(1)
    phrase = spark.createDataFrame([(1, "one two three")], corpus.BENCHMARK)
    found = find_phrases(build_index(docs), phrase, slack=2).select("row", "first", "last").distinct().collect()
    assert [tuple(row) for row in found] == [(2, 0, 2)]


# Mixing

def plain_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (5, 2, 1)[at % 3] for at, name in enumerate(names)}
    target, open_names, rest = {}, set(names), 1.5 * sum(sizes.values())
    while open_names:
        share = rest / sum(weight[name] for name in open_names)
        full = {name for name in open_names if share * weight[name] > 2 * sizes[name]}
        target |= {name: 2.0 * sizes[name] for name in full} if full else {name: share * weight[name] for name in open_names}
        rest -= sum(2 * sizes[name] for name in full)
        open_names = open_names - full if full else set()
    return target


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_mix_meets_its_targets(spark, folder):
    docs = corpus.documents(spark, folder)
    rows = mix(docs).collect()
    again = mix(docs.repartition(5)).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert len(rows) == docs.count()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        longest[row["source"]] = max(longest[row["source"]], row["size"])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    target = plain_targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(target[row["source"]])
    for name in sizes:
        assert abs(taken[name] - target[name]) <= longest[name] / 2 + 1e-6


def test_better_documents_get_the_extra_copy(spark):
    # Made up: marked-up rows against plain ones in one source, targets of half a pass.
    texts = [(number, ("word " if number % 2 else "w#$& ") * 20) for number in range(0, 3000)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "'one' AS source", "lang AS part", "lang AS copies")
    rows = mix(docs, share=0.5).collect()
    plain, marked = (sum(row["copies"] for row in rows if row["doc_id"] % 2 == odd) for odd in (1, 0))
    assert plain > 1.5 * marked and abs(plain + marked - 1500) <= 1
    assert mixed_documents(docs, share=0.5).count() == plain + marked
    assert mixed_documents(docs, share=0.5).columns == docs.columns


def test_mix_does_not_depend_on_row_order_where_ids_repeat(spark):
    texts = [(number % 3, "word " * (1 + number % 7)) for number in range(60)]
    one, other = (sorted(map(tuple, mix(documents(spark, rows).drop("source").selectExpr("*", "'one' AS source"), share=0.6).collect()))
                  for rows in (texts, texts[::-1]))
    assert one == other


def test_mix_of_odd_and_empty_tables(spark):
    assert mix(documents(spark)).count() == len(ODD_TEXTS)
    assert mix(documents(spark, [])).count() == 0


# Token files

@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.integers(0, 400), min_size=1, max_size=700), min_size=1, max_size=6))
def test_code_round_trip(documents_ids):
    packed = [np.array(ids, "<u4").tobytes() for ids in documents_ids]
    counts = np.bincount(np.concatenate(documents_ids))
    lengths = code_lengths(counts, 9)
    assert lengths.max() <= 9 and sum(2.0 ** -int(length) for length in lengths if length) <= 1
    payload, _, marks = pack(packed, lengths, canonical_codes(lengths))
    ids = unpack(payload, marks, np.array([len(ids) for ids in documents_ids]), *decoding_table(lengths))
    assert ids.tolist() == sum(documents_ids, [])


def test_unlimited_code_is_as_short_as_huffman():
    import heapq
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 7])
    heap, total = [int(count) for count in counts if count], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        total += (pair := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, pair)
    assert int((code_lengths(counts, 32).astype(int) * counts).sum()) == total


def test_files_in_order_of_their_names_hold_ascending_ids(spark):
    docs = documents(spark, [(number * 7 % 500, f"text number {number}") for number in range(500)]).repartition(3, "n_chars")
    folder = write_token_files(corpus.stored(docs, "documents"), queries.tokenizer_file("word_bpe_49k.json"), end_id=2, bucket_tokens=300)
    blocks = spark.read.parquet(f"{folder}/blocks").selectExpr("_metadata.file_name AS file", "doc_ids").orderBy("file").collect()
    assert len({row["file"] for row in blocks}) > 5
    assert [number for row in blocks for number in row["doc_ids"]] == list(range(500))
    found = read_token_files(spark, folder).orderBy("doc_id").select("start", "n_tokens").collect()
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found[:-1])]).tolist()


@pytest.mark.parametrize("rows", [ODD_TEXTS, [], None])
def test_token_files_hold_the_tokenizers_ids(spark, rows):
    path = queries.tokenizer_file("word_bpe_49k.json")
    docs = corpus.documents(spark, ODD) if rows is None else documents(spark, rows, bucket="1", start="'x'")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(((row["doc_id"], [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]) for row in docs.collect()),
                      key=lambda row: (row[0] is not None, row[0] or 0))
    folder = write_token_files(docs, path, end_id=2)
    assert os.path.isdir(folder.removeprefix("file:"))
    found = read_token_files(spark, folder).orderBy("start").collect()
    before = 0
    assert [row["doc_id"] for row in found] == [number for number, _ in expected]
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], ids) in expected
        assert (row["start"], row["n_tokens"]) == (before, len(ids))
        before += len(ids)
    if rows is None:
        report = {row["doc_id"]: row["ids_crc32"] for row in queries.file_report(docs).collect()}
        assert all(report[number] == zlib.crc32(np.array(ids, "<u4").tobytes()) for number, ids in expected)
