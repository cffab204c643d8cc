"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three letters, with
word boundaries) in order of frequency. A document's own list is compared with each profile
by the out-of-place distance: the sum, over the document's n-grams, of how far apart the two
ranks are, where an n-gram that the profile lacks counts as the profile's full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.batches import bucket_of, grouped, per_document, read_table

PROFILE_SIZE = 400
NO_LANGUAGE = "und"
_BOUNDARY = 1  # stands for everything between two words; the code point is no letter
_BITS = 21  # of a code point


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams by language: ``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@cache
def _folded() -> np.ndarray:
    """Each code point that is a letter as itself, and all others as the boundary."""
    return np.fromiter((i if chr(i).isalpha() else _BOUNDARY for i in range(0x110000)), np.int32, 0x110000)


def gram_counts(texts: list[str | None], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, n-gram and count of all n-grams of the texts, sorted by owner and n-gram.

    ``owners`` gives each text a small number; the counts of texts with the same one are
    added up. An n-gram is a number that holds its code points from the last one upwards.
    """
    lowered = [f" {text.lower()} " if text else " " for text in texts]
    points = _folded()[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
    letter = points != _BOUNDARY
    edge = np.ones(len(points), bool)
    np.logical_or(letter[1:], letter[:-1], out=edge[1:])  # one boundary for a run of other characters
    seen = np.zeros(len(_folded()), bool)
    seen[points] = True
    alphabet = np.concatenate([[0], np.flatnonzero(seen)])  # 0: no further character
    base = len(alphabet)
    dense = np.zeros(len(seen), np.int64)
    dense[alphabet] = np.arange(base)
    # Each text ends and begins with a boundary, so no n-gram reaches into the next text.
    chars, letter = dense[points[edge]], letter[edge]
    owner = np.repeat(np.asarray(owners, np.int64) * base**3, [len(text) for text in lowered])[edge]
    pairs = chars[:-1] * base + chars[1:]
    # A pair or triple may begin or end at a boundary, but not hold one inside.
    pair, triple = letter[:-1] | letter[1:], letter[1:-1]
    keys = np.concatenate([(owner + chars)[letter], (owner[1:] + pairs)[pair], (owner[1:-1] + pairs[:-1] * base + chars[2:])[triple]])
    keys.sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(keys))
    who, gram = np.divmod(keys[first], base**3)
    high, low = np.divmod(gram, base)
    high, middle = np.divmod(high, base)
    return who, (alphabet[high] << 2 * _BITS) | (alphabet[middle] << _BITS) | alphabet[low], counts


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, added up over all batches of a task."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for start, end in grouped(texts):
            names, owners = np.unique(np.array(langs[start:end], object).astype(str), return_inverse=True)
            who, grams, counts = gram_counts(texts[start:end], owners)
            for i, name in enumerate(names):
                old = total.get(name, (np.empty(0, np.int64), np.empty(0, np.int64)))
                both, where = np.unique(np.concatenate([old[0], grams[who == i]]), return_inverse=True)
                added = np.bincount(where, np.concatenate([old[1], counts[who == i]]), len(both))
                total[name] = both, added.astype(np.int64)
    for name, (grams, counts) in total.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": counts})


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all given rows with a text and a language.

    Each task adds up its own counts, so the shuffle holds one row per language, n-gram and
    task. Only ``size`` n-grams for each language reach the driver. Equally frequent n-grams
    are ranked by their code points.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).cast("string"), F.col(lang).cast("string"))
    counts = rows.mapInArrow(_language_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select("lang", "gram", "rank").collect()
    languages = tuple(sorted({row.lang for row in top}))
    grams = np.unique(np.array([row.gram for row in top], np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), size, np.int32)
    for row in top:
        ranks[np.searchsorted(grams, row.gram), languages.index(row.lang)] = row.rank
    return Profiles(languages, grams, ranks, size)


def identify(texts: list[str | None], profiles: Profiles) -> tuple[list[str], np.ndarray]:
    """The nearest language of each text and a score from 0 to 1.

    The score is one minus the distance over the largest possible one. A text without
    letters, and any text when no language was learned, is ``und`` with score 0.
    """
    size, n = profiles.size, len(texts)
    who, grams, counts = gram_counts(texts, np.arange(n))
    if not len(who) or not profiles.languages:
        return [NO_LANGUAGE] * n, np.zeros(n)
    order = np.lexsort((-counts, who))  # stable: ties stay in the order of the n-grams
    who, grams = who[order], grams[order]
    starts = np.flatnonzero(np.diff(who, prepend=-1))
    rank = np.arange(len(who)) - np.repeat(starts, np.diff(starts, append=len(who)))
    who, grams, rank = who[rank < size], grams[rank < size], rank[rank < size]
    at = np.searchsorted(profiles.grams, grams)
    known = at < len(profiles.grams)
    known[known] = profiles.grams[at[known]] == grams[known]
    of_profile = profiles.ranks[np.where(known, at, len(profiles.grams))]
    apart = np.where(of_profile < size, np.abs(of_profile - rank[:, None]), size)
    starts = np.flatnonzero(np.diff(who, prepend=-1))
    distance = np.add.reduceat(apart, starts, axis=0)
    worst = np.diff(starts, append=len(who)) * size
    best = distance.argmin(axis=1)
    names, scores = [NO_LANGUAGE] * n, np.zeros(n)
    for i, j in zip(who[starts], best, strict=True):
        names[i] = profiles.languages[j]
    scores[who[starts]] = 1 - distance[np.arange(len(best)), best] / worst
    return names, scores


def predict_languages(docs: DataFrame, profiles: Profiles, keep: list, text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with ``lang_pred`` and ``score`` (see :func:`identify`)."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)  # languages times profile size

    def run(texts: list[str | None]) -> dict[str, object]:
        names, scores = identify(texts, shared.value)
        return {"lang_pred": names, "score": scores}

    return per_document(docs, keep, text, "lang_pred string, score double", run)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    A third of the documents, by the checksum of their id, is held out of the profiles so
    that the accuracy can be measured on it. A NULL text, an empty one and one without
    letters is ``und``. A document without an id is neither learned from nor held out.
    Repeated rows are each returned.
    """
    docs = read_table(spark, location, "documents")
    part = bucket_of("doc_id", 3)
    profiles = fit_profiles(docs.where(part != 1))
    return predict_languages(docs, profiles, ["doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out")])
