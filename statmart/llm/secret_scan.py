"""Secrets in documents: known forms first, then strings whose characters look random.

A random string is told by the Shannon entropy of a window that slides over it. The counts of
the characters in the window are updated with each step: one comes in and one goes out. All
of it is SQL, and texts without anything that resembles a secret only pass four searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import read_table, unused_name

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 8
# Whole runs of these characters, from the length on that counts.
PATTERNS = {"access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
KINDS = ("assign", *PATTERNS, "entropy")

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Character classes from the narrowest on, with the entropy in bits from which a window is
# random. Twenty random characters of 16 have about 3.3 bits, of 64 about 4.1; words have less.
CLASSES = (
    ("0123456789abcdef", r"^[0-9a-f]+$", 3.0),
    ("0123456789ABCDEF", r"^[0-9A-F]+$", 3.0),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", r"[0-9]", 3.8),
)
# Random-looking strings that are no secrets: placeholders, the alphabet, paths and plain numbers.
ALLOWED = r"(?i)example|placeholder|change_?me|dummy|abcdefgh|01234567|^[0-9_-]+$|^[A-Za-z]+([/_-][A-Za-z]*)*[0-9]{0,4}$"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order: start, end (exclusive, in code points), kind and matched string."""
    order = KINDS.index(kind)
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.transform(F.arrays_zip(found.alias("m"), between.alias("b")), lambda x: F.struct(F.length(x["b"]).alias("gap"), F.coalesce(F.length(x["m"]), F.lit(0)).alias("size"), x["m"].alias("word")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,word:string>>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), (start + x["size"]).alias("end"), x["word"].alias("word"))
        return F.struct((start + x["size"]).alias("at"), F.when(x["word"].isNotNull(), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(lengths, empty, step, lambda done: done["spans"])


def _none() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int,word:string>>")


def window_entropy(word: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of ``window`` consecutive characters; 0 for a shorter string.

    The state holds the count of each character of ``alphabet`` in the window and the sum of
    ``n * log2(n)`` over the counts, from which the entropy follows.
    """
    positions = F.filter(F.transform(F.split(word, ""), lambda c: F.instr(F.lit(alphabet), c)), lambda i: i > 0)
    part = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).cast("double").alias("total"),
        F.lit(0.0).cast("double").alias("best"),
    )

    def step(state: Column, x: Column) -> Column:
        entering, leaving = x["entering"], x["leaving"]  # leaving: 0 while the window fills
        more = F.element_at(state["counts"], entering)
        less = F.when(leaving > 0, F.element_at(state["counts"], F.greatest(leaving, F.lit(1)))).otherwise(F.lit(0))
        moved = part(more + 1) - part(more) + F.when(less > 0, part(less - 1) - part(less)).otherwise(F.lit(0.0))
        total = F.when(entering == leaving, state["total"]).otherwise(state["total"] + moved)
        counts = F.transform(state["counts"], lambda n, i: n + (i + 1 == entering).cast("int") - (i + 1 == leaving).cast("int"))
        entropy = F.when(x["full"], F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    steps = F.transform(
        positions,
        lambda p, i: F.struct(
            p.alias("entering"),
            F.when(i >= window, F.element_at(positions, F.greatest(i - window + 1, F.lit(1)))).otherwise(F.lit(0)).alias("leaving"),
            (i >= window - 1).alias("full"),
        ),
    )
    return F.aggregate(steps, start, step, lambda state: state["best"])


def looks_random(word: Column) -> Column:
    """Whether a window of the string is random for the narrowest character class that holds it."""
    verdict = F.lit(False)
    for alphabet, form, least in reversed(CLASSES):
        verdict = F.when(word.rlike(form), window_entropy(word, alphabet) >= least).otherwise(verdict)
    return ~word.rlike(ALLOWED) & verdict


def scan_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with an array column of the secrets in the text, ordered by start and kind.

    Each has ``start``, ``kind`` (an index of ``KINDS``), ``end`` and ``word``. Positions count
    code points. Strings that only look random are left out where they touch a known form. A
    NULL or empty text has none. ``name`` must not be a column of ``docs``.
    """
    whole = F.col(text).cast("string")
    assigned = F.regexp_extract_all(whole, F.lit(ASSIGNMENT), F.lit(2))
    # Zipped, as inside a lambda the matches would be looked up anew for each of them.
    pairs = F.arrays_zip(_spans(whole, ASSIGNMENT, "assign").alias("span"), assigned.alias("value"))
    assign = F.transform(F.filter(pairs, lambda x: F.length(x["value"]) >= LEAST_ASSIGNED), lambda x: x["span"])
    found = [F.when(whole.rlike("(?i)passw|secret|token|api_?key"), assign)]
    found += [F.when(whole.rlike(pattern), _spans(whole, pattern, kind)) for kind, pattern in PATTERNS.items()]
    known = F.array_sort(F.concat(*[F.coalesce(spans, _none()) for spans in found]))
    base, random = unused_name(docs, "__known"), unused_name(docs, "__random")
    candidates = F.coalesce(F.when(whole.rlike(CANDIDATE), _spans(whole, CANDIDATE, "entropy")), _none())
    marked = docs.withColumns({base: known, random: candidates})
    apart = F.filter(random, lambda x: ~F.exists(base, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])) & looks_random(x["word"]))
    every = F.when(F.size(random) > 0, F.array_sort(F.concat(F.col(base), apart))).otherwise(F.col(base))
    return marked.withColumn(name, every).drop(base, random)


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, with commas between them."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mark``; other columns and rows stay."""
    name = unused_name(docs, "secrets")
    whole = F.col(text)
    start = F.struct(F.lit(1).alias("at"), F.expr("cast(array() AS array<string>)").alias("out"))

    def step(done: Column, x: Column) -> Column:
        # Secrets may overlap: what an earlier one has covered is not written again.
        gap = F.substring(whole, done["at"], F.greatest(x["start"] + 1 - done["at"], F.lit(0)))
        shown = F.when(x["start"] + 1 >= done["at"], F.lit(mark)).otherwise(F.lit(""))
        new = F.when(x["end"] + 1 > done["at"], F.concat(done["out"], F.array(gap, shown))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], x["end"] + 1).alias("at"), new.alias("out"))

    clean = F.aggregate(name, start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(whole, done["at"], F.length(whole))))
    return scan_secrets(docs, text, name).withColumn(text, F.when(F.size(name) > 0, clean).otherwise(whole)).drop(name)


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, location, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda x: x["kind"] < KINDS.index("entropy"))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(written_spans(known).cast("binary"), 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans"))
