"""License notices in documents: fingerprints find candidates, alignment measures them.

Templates and documents are sequences of words.  Of every few consecutive word
triples the one with the smallest hash is a fingerprint, so texts that share a
long enough run share a fingerprint.  An inverted index of the templates'
fingerprints picks the places worth a look; there a sequence alignment in a
narrow band reports how much of the template is present, and where.  Notices of
different licenses share most of their words, so the name and version that tell
them apart must be there besides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.corpus import hashed_words, mixed, text_slices, utf8_values
from roadlens.llm.license_templates import DISTINGUISHING, TEMPLATES
from roadlens.llm.phrase_index import FOLD

TRIPLE = 3
#: Consecutive triples of which one is kept: runs of four words always share a fingerprint.
WINNOW = 2
#: Words by which an occurrence may shift against its template.
BAND = 8
WORD = re.compile(rb"[^ ]+")


def fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and word position of every fingerprint."""
    words, of = hashed_words([text.translate(FOLD) for text in texts])
    if len(words) < TRIPLE:
        return words[:0], of[:0], of[:0]
    triples = words[:-2]
    for at in (1, 2):
        triples = mixed(triples * np.uint64(31) + words[at:len(words) - 2 + at])
    triples = np.where(of[:-2] == of[2:], triples, np.uint64(2**64 - 1))
    kept = of[:-2] == of[2:]
    beside = np.full(len(triples) + 2, 2**64 - 1, np.uint64)
    beside[1:-1] = triples
    alone = (np.roll(of, 1)[:-2] != of[:-2]) & (np.roll(of, -3)[:-2] != of[:-2])
    kept &= (triples <= beside[2:]) | (triples <= beside[:-2]) | alone
    number = of[:-2]
    begins = np.searchsorted(of, np.arange(len(texts)))
    at = np.flatnonzero(kept)
    return triples[at], number[at], at - begins[number[at]]


@lru_cache(maxsize=4)
def template_index(templates: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
    """The templates' fingerprints in order of hash, with template number and position, and their words."""
    texts = [text.encode() for _, text in templates]
    found, number, at = fingerprints(texts)
    order = np.argsort(found, kind="stable")
    return found[order], number[order], at[order], [text.translate(FOLD).split() for text in texts]


def align(template: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """Words of the template found in order near ``shift``, and the first and last place they take.

    The longest common subsequence of the template and the words, where template
    word ``i`` may stand up to ``BAND`` places off ``shift + i``.  Of equally long
    ones the one that begins last is taken, so that a notice does not borrow the
    first words of another one before it.
    """
    width = 2 * BAND + 1
    nothing = (0, 0, 0)
    row = [nothing] * (width + 1)
    for at, word in enumerate(template):
        left, new = nothing, []
        for place in range(width):
            where = shift + at + place - BAND
            best = max(left, row[place + 1], key=lambda cell: cell[:2])  # skip a word of either side
            if 0 <= where < len(words) and words[where] == word:
                count, first, _ = row[place]
                taken = (count + 1, first if count else where, where)
                if taken[:2] > best[:2]:
                    best = taken
            new.append(best)
            left = best
        row = [*new, nothing]
    return max(row, key=lambda cell: cell[:2])


def holds(words: list[bytes], phrases: list[bytes]) -> bool:
    """Whether every phrase stands in the words, unbroken."""
    text = b" %b " % b" ".join(words)
    return all(phrase in text for phrase in phrases)


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = 0.8,
                    distinguishing: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, ``coverage``, ``first_char`` and ``end_char``.

    ``coverage`` is the share of the template's words present.  The phrases that
    ``distinguishing`` lists for a license must all be among them.  Where notices
    overlap, the one with more words stands.  Null and empty texts have none;
    repeated rows report theirs each.  The templates travel to every task, so
    they should be a library of notices, not a corpus.
    """
    listed = tuple((TEMPLATES if templates is None else templates).items())
    telling = DISTINGUISHING if distinguishing is None else distinguishing
    phrases = [[b" %b " % b" ".join(phrase.encode().translate(FOLD).split()) for phrase in telling.get(name, ())] for name, _ in listed]

    def scan(text: bytes, hits: list[tuple[int, int]]) -> Iterator[tuple]:
        *_, words_of = template_index(listed)
        spans = [match.span() for match in WORD.finditer(text.translate(FOLD))]
        words = text.translate(FOLD).split()
        found, last = set(), {}
        for number, shift in sorted(hits):
            size = len(words_of[number])
            if shift - last.get(number, shift - BAND - 1) > BAND and holds(words[max(shift - BAND, 0):shift + size + BAND], phrases[number]):
                last[number] = shift
                count, first, end = align(words_of[number], words, shift)
                if count >= min_coverage * size and holds(words[first:end + 1], phrases[number]):
                    found.add((count, -number, first, end))
        taken: list[tuple[int, int]] = []
        for count, number, first, end in sorted(found, reverse=True):
            if all(end < other or first > last for other, last in taken):
                taken.append((first, end))
                yield (listed[-number][0], count / len(words_of[-number]), len(text[:spans[first][0]].decode()), len(text[:spans[end][1]].decode()))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, template, place, _ = template_index(listed)
        for part in text_slices(batches):
            texts = utf8_values(part.column("text"))
            found, number, at = fingerprints(texts)
            hits = defaultdict(list)
            low, high = np.searchsorted(known, found, "left"), np.searchsorted(known, found, "right")
            for one in np.flatnonzero(high > low).tolist():
                hits[int(number[one])] += [(int(template[entry]), int(at[one] - place[entry])) for entry in range(low[one], high[one])]
            rows = [(row, *notice) for row, places in hits.items() for notice in scan(texts[row], places)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(columns[0], pa.int64())),
                 *(pa.array(values, kind) for values, kind in zip(columns[1:], (pa.string(), pa.float64(), pa.int64(), pa.int64())))],
                ["doc_id", "license", "coverage", "first_char", "end_char"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {id_type}, license string, coverage double, first_char long, end_char long")
