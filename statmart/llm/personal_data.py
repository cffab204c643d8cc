"""Personal data in documents: exact rules first, then candidates judged by boosted trees.

Generous generators propose spans that could be contact details or account numbers. What the
exact rules find among them serves as examples, as found and rewritten in ways that the rules
miss, such as a phone number without its plus sign. Other proposals are examples of harmless
text, unless they look like the first kind. Trees over format and context then pick spans, from
a threshold calibrated so that most of them are personal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import cut_lineage, per_document, read_table
from statmart.llm.boosting import Trees, fit_examples

# The exact kinds in the order that they are listed, then those of the proposals.
KINDS = ("email", "ip", "card", "phone", "address", "number")
EXACT = KINDS[:4]
# Up to so many spans the trees are fitted in memory, from more of them by jobs over all spans.
SPANS_IN_MEMORY = 50_000
# Probabilities are counted in steps of this size.
STEP = 1e-5
# Of the training spans above the threshold at least this share must be exact finds or rewritten ones.
LEAST_PRECISION = 0.9
LEAST_PROBABILITY = 0.5
# A proposal that looks more personal than this share of the examples is no example of harmless text.
UNCERTAIN = 0.05

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, as the run's start would match as well.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}")
_ADDRESS = re.compile(r"(?<![^\s<(])[^\s@<(]+ ?(?:@|\(at\)|\[at\]) ?[^\s@]{2,}")
_HINTS = re.compile(r"(?i)(mail|contact|write|kontakt|correo|courriel)|(phone|tel|call|fax|mobile|m[óo]vil)|(card|visa|account|iban|konto|cuenta|carte)|(address|host|server|ip)")

FEATURES = ("digits", "letters", "separators", "groups", "longest_group", "shortest_group", "plus", "parentheses", "dots", "at_sign", "length", "letter_before", "letter_after", "hint_mail", "hint_phone", "hint_card", "hint_address", "checksum")


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As the leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in linear time."""
    start, at = 0, text.find("@")
    while at >= 0:
        before = text[start:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if local else None
        if match:
            yield at - local, match.end()
        start = match.end() if match else at + 1
        at = text.find("@", start)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (exclusive) of what the exact rules find; spans of one kind don't overlap."""
    found = [(0, start, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, match.start(), match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, match.start(), match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((3, match.start(), match.end()))
    return found


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of everything that could be personal data."""
    if "@" in text or "(at)" in text or "[at]" in text:
        yield from ((4, match.start(), match.end()) for match in _ADDRESS.finditer(text))
    yield from ((5, match.start(), match.end()) for match in _NUMBER.finditer(text))


def span_features(text: str, start: int, end: int) -> list[float]:
    """The numbers named in ``FEATURES``: format of the span, and hints in the text before it."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    groups_of_digits = re.findall(r"[0-9]+", span)
    groups = [len(group) for group in groups_of_digits] or [0]
    hints = [0.0] * 4
    for match in _HINTS.finditer(before):
        hints[match.lastindex - 1] = 1.0
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    return [
        digits,
        letters,
        len(span) - digits - letters,
        len(groups),
        max(groups),
        min(groups),
        span.count("+"),
        span.count("("),
        span.count("."),
        span.count("@"),
        len(span),
        before[-1:].isalpha(),
        text[end : end + 1].isalpha(),
        *hints,
        passes_luhn("".join(groups_of_digits)),
    ]


def rewritten(kind: int, found: str) -> list[str]:
    """An exact find as people write it where the exact rules miss it."""
    if KINDS[kind] == "email":
        return [found.replace("@", " (at) "), found.replace("@", "[at]")]
    groups = re.findall(r"[0-9]+", found)
    if KINDS[kind] == "card":
        digits = "".join(groups)
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    if KINDS[kind] == "phone":
        local = groups[1:] if len(groups) > 2 else groups  # without the country's number
        return [found[1:], *(sign.join(part) for sign in " -." for part in (groups, local) if len(part) > 1)]
    return []


def _inspect(texts: list[str | None]) -> dict[str, object]:
    exact, candidates, examples = [], [], []
    for text in texts:
        known = exact_spans(text) if text else []
        exact.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
        some = []
        for kind, start, end in proposals(text) if text else ():
            # 2: found by an exact rule; 1: touches such a find and is no example of either kind.
            agrees = max((2 if abs(s - start) <= 1 and abs(e - end) <= 1 else 1 for _, s, e in known if s < end and start < e), default=0)
            some.append({"kind": kind, "start": start, "end": end, "agrees": agrees, "features": span_features(text, start, end)})
        candidates.append(some)
        others = []
        for kind, start, end in known:
            ways = rewritten(kind, text[start:end])
            if ways:  # one for each find, so that these examples don't outnumber the rest
                before, other, after = text[max(0, start - 30) : start], ways[start % len(ways)], text[end : end + 1]
                others.append(span_features(before + other + after, len(before), len(before) + len(other)))
        examples.append(others)
    return {"exact": exact, "candidates": candidates, "rewritten": examples}


def propose_spans(docs: DataFrame, keep: list, text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with ``exact`` spans and ``candidates``; a NULL text has none.

    ``rewritten`` holds the features of the exact spans in other spellings, to learn from.
    """
    span, features = "kind:int,start:int,end:int", "array<double>"
    fields = f"exact array<struct<{span}>>, candidates array<struct<{span},agrees:int,features:{features}>>, rewritten array<{features}>"
    return per_document(docs, keep, text, fields, _inspect)


def fit_spans(proposed: DataFrame, doc_id: str = "doc_id", limit: int = SPANS_IN_MEMORY) -> tuple[Trees, float]:
    """Trees for candidate spans and the probability from which a candidate is picked.

    They learn from every span; ``limit`` only says up to how many are fitted in memory.
    Candidates that no exact rule finds may still be personal: a first set of trees tells which
    ones look like the examples, and these are left out. The threshold is the lowest one of at
    least 0.5 that keeps the share of personal spans at ``LEAST_PRECISION``.
    """
    found = proposed.select(F.col(doc_id).alias("id"), F.explode("candidates").alias("c")).where("c.agrees <> 1")
    # The features only tell spans apart that share an id and a place, as in documents without an id.
    found = found.select(F.xxhash64("id", "c.start", "c.features").alias("draw"), (F.col("c.agrees") == 2).cast("int").alias("label"), "c.features")
    other = proposed.select(F.col(doc_id).alias("id"), F.posexplode("rewritten").alias("place", "features"))
    other = other.select(F.xxhash64("id", "place", "features").alias("draw"), F.lit(1).alias("label"), "features")
    # Every second span in the order of the hashes trains the trees, the others calibrate the threshold.
    ordered = found.unionByName(other).orderBy("draw", "features", "label")
    spans = cut_lineage(ordered.select("features", "label", (F.monotonically_increasing_id() % 2 == 0).alias("training")))
    likely = _with_chance(spans, fit_examples(spans.where("training"), limit))
    least = likely.where("label = 1").agg(F.percentile("chance", F.lit(UNCERTAIN))).first()[0]
    sure = spans if least is None else likely.where((F.col("label") == 1) | (F.col("chance") < least)).drop("chance")
    trees = fit_examples(sure.where("training"), limit)
    chances = _with_chance(sure.where("not training"), trees).where(F.col("chance") >= LEAST_PROBABILITY)
    counts = sorted(chances.groupBy("chance").agg(F.sum("label"), F.count("*")).collect(), reverse=True)
    chance, right, every = np.array(counts, float).reshape(-1, 3).T
    good = chance[right.cumsum() >= LEAST_PRECISION * every.cumsum()]
    return trees, float(good.min()) if len(good) else 1.01


def _with_chance(spans: DataFrame, trees: Trees) -> DataFrame:
    """``spans`` with the probability ``chance`` of their ``features``, rounded down to a ``STEP``."""
    shared = spans.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def chance(features):
        import pandas as pd

        rows = np.array(features.tolist(), float).reshape(-1, len(FEATURES))
        return pd.Series(np.floor(shared.value.probability(rows) / STEP) * STEP)

    return spans.withColumn("chance", chance("features"))


def pick_spans(proposed: DataFrame, trees: Trees, threshold: float) -> DataFrame:
    """``proposed`` with the array column ``spans``: the exact ones, then the picked candidates apart from them."""
    shared = proposed.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("array<double>")
    def probabilities(candidates):
        import pandas as pd

        sizes = candidates.map(len).to_numpy()
        rows = np.array([c["features"] for row in candidates for c in row], float).reshape(-1, len(FEATURES))
        return pd.Series(np.split(shared.value.probability(rows), np.cumsum(sizes)[:-1]), dtype=object)

    plain = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    free = lambda x: ~F.exists("exact", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    scored = proposed.withColumn("probability", probabilities("candidates"))
    picked = F.filter("candidates", lambda x, i: (F.element_at("probability", i + 1) >= threshold) & free(x))
    return scored.withColumn("spans", F.array_sort(F.concat("exact", F.transform(picked, plain)))).drop("probability")


def written_spans(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, with commas between them."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def hide_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with every span of its column ``spans`` replaced in the text by its kind, like ``[email]``.

    Spans that overlap are replaced together by the kind of the first one. NULL stays NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(text).to_pylist(), batch.column("spans").to_pylist(), strict=True)
            hidden = pa.array([None if t is None else _without(t, spans) for t, spans in rows], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, hidden)

    return found.mapInArrow(run, found.schema)


def _without(text: str, spans: list[dict[str, int]]) -> str:
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"[{KINDS[span['kind']]}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Number and places of the personal data in every document.

    The texts are read once; their candidate spans are kept in the shared checkpoint folder.
    """
    proposed = cut_lineage(propose_spans(read_table(spark, location, "documents"), ["doc_id"]))
    found = pick_spans(proposed, *fit_spans(proposed))
    kinds = F.transform("exact", lambda x: x["kind"])
    counts = [(F.size("exact") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(EXACT)]
    return found.select("doc_id", *counts, F.sha2(written_spans("exact").cast("binary"), 256).alias("base_sha256"), written_spans("spans").alias("spans"))
