"""Credentials in documents: patterns find candidates, a random forest removes the false ones.

The forest sees what a reader would look at: how long the candidate is, how its
characters change between kinds, how much of it is ordinary words, where the
document comes from and which words stand next to it.  It is trained on findings
that somebody labelled.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored

#: A private key through its END line; without one, the header and key lines that follow.
KEY_BEGIN, KEY_END = (rf"-----{word} [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----" for word in ("BEGIN", "END"))
KEY_BLOCK = (rf"{KEY_BEGIN}(?:(?:[^-]++|-(?!----))*+{KEY_END}"
             r"|(?:(?:\s|\\[nr])++(?:[A-Z][A-Za-z-]*+: [^\r\n\\]++|[0-9A-Za-z+/=]{40,}+|[0-9A-Za-z+/=]++(?=\s*+\z)))*+)")
#: An assigned value: through the closing quote of its line, else to the next blank or quote.
ASSIGNED = (r"(?:\"(?![\s,;)\]}])(?:[^\"\\\r\n]|\\.){6,}+\"|'(?![\s,;)\]}])(?:[^'\\\r\n]|\\.){6,}+'"
            r"|[\"']?[^\s\"']{6,}+[\"']?)")
#: What a credential can look like: issued keys, key blocks, assigned values, bare digests.
#: Repetitions are possessive, so that their length is not bounded by the stack.
CANDIDATE = "|".join((
    r"AKIA[0-9A-Z]{16}", r"gh[pousr]_[0-9A-Za-z]{36,}+", r"xox[abprs]-[0-9A-Za-z-]{10,}+", KEY_BLOCK,
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?\s*+[=:]\s*+"
    rf"(?![\"']?-----BEGIN ){ASSIGNED}",
    r"\b[0-9a-f]{32,}+\b"))
#: The value inside an assignment.
VALUE = r"(?is)^(?:[a-z_-]+[\"']?\s*[=:]\s*)?[\"']?(.*?)[\"']?$"
#: Words that placeholders are made of.
DICTIONARY = ("your", "password", "secret", "token", "key", "example", "change", "change_?me", "sample", "dummy", "test", "here",
              "insert", "none", "null", "true", "false", "user", "admin", "value", "string", "default", "placeholder", "env", "config",
              "with", "this", "that", "the", "and", "not", "for", "from", "get", "set", "my", "is", "to", "of", "in", "xxx+")
HARMLESS_PATHS = "test|example|sample|fixture|docs?/|readme|mock"
HARMLESS_WORDS = r"\b(example|sample|dummy|placeholder|checksum|sha1|sha256|md5|commit|revision|digest|hash|etag)\b"
TELLING_WORDS = r"\b(password|passwd|pwd|secret|token|credential|login|auth|key)\b"
CONTEXT_CHARS = 60
FEATURES = ("length", "transitions", "distinct_share", "dictionary_share", "harmless_path", "harmless_words", "telling_words")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate with its surroundings: ``doc_id``, ``path``, ``first_char``, ``candidate``, ``before``, ``after``.

    ``path`` names the column that says where a document comes from.  Null and
    empty texts have no candidates; repeated rows report theirs each.
    """
    open_mark, end_mark = "\ue000", "\ue001"  # private characters; those in the text become blanks
    marked = F.split(F.regexp_replace(F.translate("text", open_mark + end_mark, "  "), f"({CANDIDATE})", f"{open_mark}$1{end_mark}"), open_mark)
    rows = (docs.filter(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.col(path).cast("string").alias("path"), marked.alias("parts"))
            .select("doc_id", "path", "parts", F.explode(F.expr("sequence(1, size(parts) - 1)")).alias("at")))
    part, last = F.get("parts", F.col("at")), F.get("parts", F.col("at") - 1)
    ahead = F.aggregate(F.slice("parts", 1, F.col("at")), F.lit(0), lambda total, one: total + F.length(one))
    return rows.select(
        "doc_id", "path", (ahead - F.col("at") + 1).cast("long").alias("first_char"),
        F.substring_index(part, end_mark, 1).alias("candidate"),
        F.right(F.substring_index(last, end_mark, -1), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.substring_index(part, end_mark, -1), F.lit(CONTEXT_CHARS)).alias("after"))


def described(candidates: DataFrame) -> DataFrame:
    """The candidates with the forest's features."""
    value = F.regexp_extract("candidate", VALUE, 1)
    size = F.greatest(F.length(value), F.lit(1))
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])"))
    around = F.lower(F.concat_ws(" ", "before", "after"))

    def found(text: Column, pattern: str) -> Column:
        return F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")

    return candidates.withColumns({
        "length": F.length(value).cast("double"), "transitions": changes / size,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "harmless_path": found(F.lower("path"), HARMLESS_PATHS), "harmless_words": found(around, HARMLESS_WORDS),
        "telling_words": found(F.lower(F.concat_ws(" ", "before", "candidate")), TELLING_WORDS)})


def train_filter(findings: DataFrame, max_findings: int = 50_000, trees: int = 40, seed: int = 11) -> PipelineModel | None:
    """Train the forest on labelled findings: the columns of ``find_candidates`` and ``is_secret``.

    Of more than ``max_findings`` labelled rows those with the smallest hash are
    used; rows without a label are ignored.  Without any labelled row there is
    nothing to learn from, and no forest: ``find_secrets`` then keeps every candidate.
    """
    chosen = (described(findings.filter("is_secret IS NOT NULL")).withColumn("label", F.col("is_secret").cast("double"))
              .orderBy(F.xxhash64("doc_id", "candidate", "first_char")).limit(max_findings)
              .select("label", *FEATURES))
    chosen = stored(chosen, "labelled-findings")
    if chosen.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed)]).fit(chosen)


def find_secrets(docs: DataFrame, model: PipelineModel | None, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for real, with their ``probability``.

    The credential itself is not repeated in the result: ``first_char`` and
    ``n_chars`` say where it stands and ``secret_sha256`` which ones are equal.
    Without a model all candidates are returned, their probability null.
    """
    candidates = find_candidates(docs, path)
    if model is None:
        judged = candidates.withColumn("probability", F.lit(None).cast("double"))
    else:
        judged = (model.transform(described(candidates)).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
                  .filter(F.col("probability") >= threshold))
    return judged.select(
        "doc_id", "path", "first_char", F.length("candidate").cast("long").alias("n_chars"), F.sha2("candidate", 256).alias("secret_sha256"), "probability")
