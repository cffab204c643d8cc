"""Toxicity scores, learned by weak supervision.

Many simple voters look at a document: words and beginnings of words that toxic documents
prefer, and patterns of shouting. A generative model of the votes estimates how often each
voter speaks up in toxic and in clean documents, and which voters only repeat each other. Its
posterior labels train a linear classifier over the votes, which then scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import bucket_of, cut_lineage, per_document, read_table
from statmart.llm.decontamination import words_of

# The classifier is fitted on at most so many labelled documents, and has at most so many voters.
TRAINING_ROWS = 20_000
VOTERS = 600
# Insults that always vote; the other words come from the labelled documents.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
PATTERNS = ("!!", "??", "$#")
HEAD = 4  # bytes of the shortest beginning of a word
_LENGTHS = (4, 5, 6, 7, 8, 10)
_LEAST_DOCUMENTS = 4


def terms_of(text: str | None) -> set[bytes]:
    """All words of at least four bytes, and their beginnings."""
    found = {word for word in words_of(text) if len(word) >= HEAD}
    return found | {word[:n] for word in found for n in _LENGTHS if len(word) > n}


@dataclass(frozen=True)
class ToxicityModel:
    """Voters (terms by their number, and ``PATTERNS`` after them) and the classifier's weights."""

    terms: dict[bytes, int]
    weights: np.ndarray
    intercept: float

    @property
    def heads(self) -> frozenset[bytes]:
        return frozenset(term[:HEAD] for term in self.terms)


def votes_of(text: str | None, terms: dict[bytes, int], heads: frozenset[bytes]) -> list[int]:
    """Numbers of the voters that speak up for a text."""
    likely = {word for word in words_of(text) if word[:HEAD] in heads}
    found = {terms[t] for word in likely for t in (word, *(word[:n] for n in _LENGTHS if len(word) > n)) if t in terms}
    return [*found, *(len(terms) + i for i, pattern in enumerate(PATTERNS) if text and pattern in text)]


def _term_counts(only: frozenset[bytes] | None):
    """Count the documents of each label that hold a term, for all terms or the given ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = terms_of(text)
                counts[label].update(found if only is None else found & only)
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.binary()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])

    return run


def find_terms(sample: DataFrame, limit: int = VOTERS) -> list[bytes]:
    """The terms that tell toxic documents best, from a bounded sample (``text``, ``label``)."""
    summed = [F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")]
    schema = "term binary, clean long, toxic long"
    count = lambda rows, only: rows.select("text", "label").mapInArrow(_term_counts(only), schema).groupBy("term").agg(*summed)
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    # Most terms occur in few documents; those of toxic ones are counted in clean ones afterwards.
    least = max(_LEAST_DOCUMENTS, toxic // 400)
    common = count(sample.where("label = 1"), None).where(F.col("toxic") >= least).select("term", "toxic").collect()
    in_toxic = {bytes(row.term): row.toxic for row in common}
    in_clean = {bytes(row.term): row.clean for row in count(sample.where("label = 0"), frozenset(in_toxic)).collect()}

    def strength(term: bytes) -> float:
        a, b = (in_toxic[term] + 0.5) / (toxic + 1), (in_clean.get(term, 0) + 0.5) / (clean + 1)
        return in_toxic[term] * float(np.log(a / b))

    best = sorted((t for t in in_toxic if strength(t) > 0), key=lambda t: (-strength(t), t))[:limit]
    return list(dict.fromkeys([*(word.encode() for word in LEXICON), *best]))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Probability that each document is toxic, from the votes and the given label.

    The given label is one more voter, as people err too. The rates at which voters speak up
    start from it and are then estimated together with the posterior. A voter that is
    correlated with others, within documents of the same label, shares its weight with them.
    """
    votes = np.hstack([votes, labels[:, None]])
    posterior = labels * 0.98 + 0.01
    for _ in range(rounds):
        rates = [(votes.T @ p + 0.1) / (p.sum() + 0.2 + 0.1) for p in (posterior, 1 - posterior)]
        expected = np.outer(posterior, rates[0]) + np.outer(1 - posterior, rates[1])
        apart = votes - expected
        spread = np.sqrt((apart**2).mean(axis=0) + 1e-9)
        correlation = np.clip((apart.T @ apart) / len(votes) / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, (correlation[:-1] * (correlation[:-1] > 0.1)).sum(axis=0))
        share[-1] = 1
        spoken, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = votes @ (share * (spoken - silent)) + (share * silent).sum()
        odds += np.log((posterior.sum() + 1) / ((1 - posterior).sum() + 1))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, targets: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression on soft labels (Newton's method)."""
    rows = np.hstack([votes, np.ones((len(votes), 1))])
    weights = np.zeros(rows.shape[1])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (targets - p) - ridge * weights
        weights += np.linalg.solve((rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + np.diag(ridge), slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", limit: int = TRAINING_ROWS) -> ToxicityModel:
    """The classifier, from at most ``limit`` labelled documents: those with the smallest hash of their id.

    A document labelled twice counts as toxic if one label says so. Without toxic or without
    clean examples only the lexicon is left, and a document with one of its words is toxic.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    sample = cut_lineage(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id"))
    terms = {term: i for i, term in enumerate(find_terms(sample))}
    heads = frozenset(term[:HEAD] for term in terms)
    found = per_document(sample, ["label"], "text", "votes array<int>", lambda texts: {"votes": [votes_of(t, terms, heads) for t in texts]}).collect()
    votes = np.zeros((len(found), len(terms) + len(PATTERNS)), np.float32)
    for row, (_, numbers) in zip(votes, found, strict=True):
        row[numbers] = 1
    known_labels = np.array([row[0] for row in found])
    if len(set(known_labels.tolist())) < 2:
        return ToxicityModel(terms, np.where(np.arange(votes.shape[1]) < len(LEXICON), 6.0, 0.0), -3.0)
    weights = fit_linear(votes, posterior_labels(votes, known_labels))
    # The posterior's scale is that of the votes; the given labels say where one half lies.
    scale = fit_linear((votes @ weights[:-1] + weights[-1])[:, None], known_labels, penalty=1e-3)
    return ToxicityModel(terms, weights[:-1] * scale[0], float(weights[-1] * scale[0] + scale[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list, text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with the ``score`` (0 to 1) of its text; NULL is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast((model, model.heads))  # a few hundred terms

    def run(texts: list[str | None]) -> dict[str, object]:
        model, heads = shared.value
        odds = np.array([model.weights[votes_of(text, model.terms, heads)].sum() for text in texts]) + model.intercept
        return {"score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))}

    return per_document(docs, keep, text, "score double", run)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document; a fifth of them, by the checksum of the id, is held out of the training."""
    docs, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    part = bucket_of("doc_id", 5)
    model = fit_toxicity(docs, labels.where(part != 0))
    scored = score_toxicity(docs, model, ["doc_id", F.coalesce(part == 0, F.lit(False)).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
