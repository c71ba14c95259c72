"""Line-first quality rules: clean the lines, then judge the document.

Every line is tested on its own for punctuation, navigation and boilerplate.
Failing lines are removed, and a document that loses too large a share of its
text that way is rejected.  Documents that are very short or mostly repeat
themselves are rejected before the line rules count.

Words are maximal runs without ASCII white space.  A null text has no words and
is rejected; rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.corpus import text_slices, utf8_values

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Endings of a complete sentence, in UTF-8.
SENTENCE_ENDS = tuple(mark.encode() for mark in (".", "!", "?", ":", ";", "\"", "'", ")", "…", "”", "’", "»", "。", "！", "？", "।", "؟"))
#: Items that menus and page footers consist of.
NAVIGATION = re.compile(
    rb"(?i)^\W*(home|menu|about( us)?|contact( us)?|login|log in|sign in|sign up|register|search|next|previous"
    rb"|share|tweet|read more|back to top|skip to (main )?content)\W*$")
BOILERPLATE = re.compile(
    rb"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|uses? cookies"
    rb"|enable javascript|subscribe to our newsletter)\b")

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, n_lines long, n_failed_lines long, lost_share double, kept boolean")


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the document's verdict."""

    min_words: int = 50  # shorter documents are rejected
    max_repeat_share: float = 0.5  # of words inside repeated three-word windows
    max_marks_per_word: float = 1.5  # punctuation marks; prose has well below one
    min_open_words: int = 4  # a line of fewer words must end like a sentence
    max_separators: int = 2  # bars between menu entries
    max_lost_share: float = 0.3  # of the characters that lines can lose


def line_fails(line: bytes, rules: LineRules) -> bool:
    """Whether a line with words is punctuation noise, navigation or boilerplate."""
    words = len(line.split())
    marks = len(line) - len(line.translate(None, PUNCTUATION))
    if marks > rules.max_marks_per_word * words + 2:
        return True
    if words < rules.min_open_words and not line.rstrip().endswith(SENTENCE_ENDS):
        return True
    if line.count(b" | ") >= rules.max_separators or NAVIGATION.match(line):
        return True
    return bool(BOILERPLATE.search(line))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    marked = bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            marked[at:at + 3] = b"\1\1\1"
    return sum(marked)


def judge(text: bytes, rules: LineRules) -> tuple[tuple, bytes]:
    """A document's verdict, in the order of ``VERDICT``, and its text without failed lines."""
    words = text.split()
    lines = text.split(b"\n")
    seen, duplicates, good, filled, lost = set(), 0, [], 0, 0
    for line in lines:
        if not line.strip():
            good.append(line)
            continue
        filled += 1
        if line in seen:
            duplicates += 1
        seen.add(line)
        if line_fails(line, rules):
            lost += len(line)
        else:
            good.append(line)
    repeats = repeated_words(words)
    base_failed = len(words) < rules.min_words or repeats > rules.max_repeat_share * len(words)
    lost_share = lost / max(1, len(text))
    verdict = (len(words), len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
               len(text) - len(text.translate(None, SYMBOLS)), duplicates, repeats, base_failed,
               filled, len(lines) - len(good), lost_share,
               not base_failed and lost_share <= rules.max_lost_share)
    return verdict, b"\n".join(good)


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: ``doc_id``, the counts, the verdict and ``clean_text``.

    Other columns of ``docs`` are ignored, so their names cannot clash.
    """
    names = [field.split()[0] for field in VERDICT.split(", ")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [judge(text, rules) for text in utf8_values(part.column("text"))]
            columns = [pa.array(values) for values in zip(*(verdict for verdict, _ in found))]
            clean = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, clean], ["doc_id", *names, "clean_text"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {VERDICT}, clean_text string")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failed lines; all columns stay.

    ``n_chars``, where present, follows the shortened text.
    """
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [judge(text, rules) for text in utf8_values(part.column("text"))]
            kept = pa.array([verdict[-1] for verdict, _ in found])
            clean = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
            yield part.set_column(part.schema.get_field_index("text"), "text", clean).filter(kept)

    out = docs.mapInArrow(cleaned, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
