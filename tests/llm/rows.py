"""Small made-up corpora for the tests."""

from roadlens.llm.corpus import DOCUMENTS

#: Invented texts with the odd cases: null, empty, blanks only, other scripts,
#: repeated rows, a repeated id, control strings and one long text.
ODD_TEXTS = [
    (1, "The river rose over night. Nobody had seen it coming.\nThe bridge held."),
    (2, None), (3, ""), (4, "  \n\t \n"),
    (5, "Élan, naïve café — 東京 で 会った。 ΑΣ Σ"), (6, "a  b   c\n\nd\r\ne ▁ f▁ g <unk> </s> <|endoftext|>"),
    (7, "The river rose over night. Nobody had seen it coming.\nThe bridge held."),
    (7, "The river rose over night. Nobody had seen it coming.\nThe bridge held."),
    (8, "same id, first text"), (8, "same id, second text"),
    (9, "word " * 30_000), (None, "a row without an id"), (10, "x" * 5000), (11, "\x00\x0b\x1c it's DON'T I'll\x85end"),
]


def documents(spark, texts=ODD_TEXTS, **more):
    """A documents table of ``(doc_id, text)`` rows; more columns may be added to test name clashes."""
    rows = [(number, text, "en", f"src{(number or 0) % 3}" if number != 5 else None, len(text or "")) for number, text in texts]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name, value in more.items():
        df = df.selectExpr("*", f"{value} AS {name}")
    return df
