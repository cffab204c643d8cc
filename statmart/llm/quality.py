"""Document quality: plain rules first, then boosted trees over statistics of the text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import cut_lineage, per_document, read_table
from statmart.llm.boosting import Trees, fit_trees

# Labelled documents that the trees learn from, at most.
TRAINING_ROWS = 20_000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
# Documents below this probability of being good are rejected.
LEAST_SCORE = 0.5

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_digits", "n_marks", "n_distinct_words")
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!?.,;:"

# The statistics that the trees see, each with the direction in which quality may move:
# -1 where more of it never makes a document better.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "upper_share": -1,
    "digit_share": -1,
    "mark_share": 0,
    "distinct_word_share": 0,
    "line_words": 0,
}


def repeated_words(words: list[bytes], length: int = REPEAT_WORDS) -> int:
    """Number of words that lie in a run of ``length`` words which occurs more than once."""
    n = len(words) - length + 1
    if n < 2 or len(set(map(hash, zip(*(words[i:] for i in range(length)), strict=False)))) == n:
        return 0  # all runs have hashes of their own, so no two are equal
    numbers: dict[bytes, int] = {}
    run = word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    for end in range(1, length):  # number the runs of end + 1 words from those of end words
        run = np.unique(run[: len(words) - end] * len(numbers) + word[end:], return_inverse=True)[1]
    found = np.bincount(run)[run] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += found
    edges[length:] -= found
    return int((edges.cumsum() > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``. Words are what ASCII white space separates."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(raw) - len(raw.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, _UPPER)),
        len(raw) - len(raw.translate(None, _UPPER + _LOWER)),
        len(raw) - len(raw.translate(None, _DIGITS)),
        len(raw) - len(raw.translate(None, _MARKS)),
        len(set(words)),
    )


def document_statistics(docs: DataFrame, keep: list, text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with the counts of :func:`text_statistics`; NULL is an empty text."""

    def run(texts: list[str | None]) -> dict[str, object]:
        return dict(zip(_COUNTS, zip(*map(text_statistics, texts), strict=True), strict=True))

    return per_document(docs, keep, text, ", ".join(f"{name} long" for name in _COUNTS), run)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row of ``FEATURES`` for each document, from its counts."""
    c = {name: np.asarray(counts[name], float) for name in _COUNTS}
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    columns = [
        c["n_words"],
        c["word_chars"] / words,
        c["n_symbols"] / chars,
        c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words,
        c["n_upper"] / np.maximum(c["n_letters"], 1),
        c["n_digits"] / chars,
        c["n_marks"] / words,
        c["n_distinct_words"] / words,
        c["n_words"] / lines,
    ]
    return np.stack(columns, axis=1)


def fit_quality(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", limit: int = TRAINING_ROWS) -> Trees:
    """Trees that tell good documents (label 1) from bad ones.

    They learn from the statistics of at most ``limit`` labelled documents, those with the
    smallest hash of their id. A document labelled twice counts with its smallest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("__id")).agg(F.min(label).alias("__label"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(limit)
    rows = statistics.join(F.broadcast(chosen), F.col(doc_id) == F.col("__id")).dropDuplicates(["__id"])
    sample = rows.select("__label", *_COUNTS).orderBy("__id").toPandas()
    return fit_trees(features({name: sample[name].to_numpy() for name in _COUNTS}), sample["__label"].to_numpy(float), list(FEATURES.values()))


def judge_quality(statistics: DataFrame, trees: Trees) -> DataFrame:
    """``statistics`` with ``base_failed``, ``score`` and ``kept``.

    A document fails the rules with fewer than ten words, or when over a fifth of its words
    lie in repeated runs. Of the others those with a score of at least 0.5 are kept.
    """
    shared = statistics.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(counts):
        import pandas as pd

        return pd.Series(shared.value.probability(features({name: counts[name].to_numpy() for name in _COUNTS})))

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = statistics.withColumns({"base_failed": failed, "score": score(F.struct(*_COUNTS))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Statistics and verdict of every document.

    The texts are read once: their statistics, a few numbers for each document, are kept in
    the shared checkpoint folder for both training and scoring. A NULL text has no words.
    """
    statistics = cut_lineage(document_statistics(read_table(spark, location, "documents"), ["doc_id"]))
    judged = judge_quality(statistics, fit_quality(statistics, read_table(spark, location, "labels")))
    return judged.select("doc_id", *_COUNTS[:5], "base_failed", "kept", "score")
