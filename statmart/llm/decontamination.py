"""Benchmark decontamination: find every passage that a document shares with test items.

The passages are searched with the Wu-Manber method over words instead of characters. All
passages of one length are searched together. The last two words under the search window
say how far the window can move without missing a passage; only where they end a passage is
it compared in full. Most positions of a clean document are never looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import per_document, read_table

WINDOW_WORDS = 13
# Test sets are small next to the documents. The passages of a larger set would not fit in
# each worker; search it in several parts then.
MAX_TEST_CHARACTERS = 50_000_000

# Bytes of UTF-8: letters A-Z become lower case, other ASCII except digits and a-z separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any characters beyond ASCII."""
    return text.encode().translate(FOLD).split() if text else []


class PassageSearch:
    """All passages of one length, with the tables that let the search skip ahead."""

    def __init__(self, length: int, passages: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.longest_step = length - self.block + 1
        self.steps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], tuple[str, ...]]] = defaultdict(dict)
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                block = passage[end - self.block : end]
                self.steps[block] = min(self.steps.get(block, self.longest_step), length - end)
            self.buckets[passage[-self.block :]][passage] = tuple(items)

    def find(self, words: list[bytes]) -> Iterable[tuple[int, tuple[str, ...]]]:
        """Start and items of each occurrence, from left to right."""
        length, block, steps, longest = self.length, self.block, self.steps, self.longest_step
        end = length
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = steps.get(last, longest)
            if step:
                end += step
                continue
            items = self.buckets[last].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[PassageSearch]:
    """One search per passage length: ``window`` words, or all words of a shorter item."""
    passages: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            passages[length][tuple(words[start : start + length])].add(item_id or "")
    return [PassageSearch(length, found) for length, found in sorted(passages.items())]


def contamination(text: str | None, searches: list[PassageSearch]) -> tuple[int, int, list[str]]:
    """Number of words, number of words inside a shared passage, and the items they come from."""
    words = words_of(text)
    hit, items = 0, set()
    spans = []
    for search in searches:
        for start, of in search.find(words):
            spans.append((start, start + search.length))
            items.update(of)
    reached = 0
    for start, end in sorted(spans):
        hit += max(0, end - max(start, reached))
        reached = max(reached, end)
    return len(words), hit, sorted(items)


def mark_contaminated(
    docs: DataFrame,
    tests: DataFrame,
    keep: list,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """The ``keep`` columns of each document with what it shares with the test items.

    Adds ``n_words``, ``n_hit`` (words inside a shared passage), ``items`` (ids as text,
    sorted) and ``contaminated``: at least one hit, and hits make up 5 % of the words.
    A NULL or empty text has no words and is clean, an item without words matches nothing,
    repeated items count once, and an item without an id is listed as an empty text.
    """
    size = tests.agg(F.sum(F.length(item_text))).first()[0] or 0
    if size > MAX_TEST_CHARACTERS:
        raise ValueError(f"the test items hold {size} characters; search them in parts of at most {MAX_TEST_CHARACTERS}")
    items = [tuple(row) for row in tests.select(F.col(item_id).cast("string"), F.col(item_text).cast("string")).distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(items)
    built: dict[int, list[PassageSearch]] = {}

    def run(texts: list[str | None]) -> dict[str, object]:
        if not built:
            built[0] = build_searches(shared.value, window)
        words, hits, of = zip(*(contamination(t, built[0]) for t in texts), strict=True)
        return {"n_words": words, "n_hit": hits, "items": of, "contaminated": [h > 0 and 20 * h >= w for h, w in zip(hits, words, strict=True)]}

    return per_document(docs, keep, text, "n_words long, n_hit long, items array<string>, contaminated boolean", run)


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items' ids."""
    found = mark_contaminated(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
