"""Near-duplicate documents by the weighted Jaccard similarity of their five-word runs.

Each document is a bag of word runs with their counts. BagMinHash signatures of such bags
agree in each component with a probability equal to their weighted Jaccard similarity. A
point process in time runs for every run of words and every strip of weight levels; strips
double in width, so a count of a million needs twenty of them. A component's value is the
time of its first point below the counted weight.

Groups of components form bands. Documents that share a band meet in a bucket, where they are
first compared with one member. Where this leaves different classes in a bucket, all members of
different classes are compared, in cells of bounded size. Short marks of the signatures rule out
most pairs that are not similar; the bags' real overlap decides on a link, and linked documents
form a class.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import cut_lineage, per_document, read_table, unused_name
from statmart.llm.decontamination import FOLD
from statmart.session import shared_dir

RUN_WORDS = 5
LEAST_SIMILARITY = 0.8
# Two documents of similarity 0.8 share no band with a probability of 1 in 37,000.
BANDS = 20
BAND_SIZE = 4
COMPONENTS = BANDS * BAND_SIZE
# Signatures of two bags of similarity 0.8 agree in fewer components with a probability of 1 in 300,000.
LEAST_AGREEING = 46
# Bytes of bags on each side of a cell, in which the members of a bucket are compared.
CELL_BYTES = 2**22

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 2**64)
_DOC_SHIFT = np.uint64(48)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.ones(2**bits, np.uint64), np.ones(2**bits, np.uint64)
    up[1:], down[1:] = _ODD, _INVERSE
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and a 64-bit hash for every word, in order.

    Words are lower-case runs of ASCII letters and digits and of any other characters beyond ASCII.
    """
    raw = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" ".join(raw).translate(FOLD) + b" ", np.uint8)
    inside = data != 32
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers(max(20, len(data).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(data * up[: len(data)])])
    firsts = np.cumsum([0] + [len(r) + 1 for r in raw[:-1]]) if raw else np.empty(0, int)
    return np.searchsorted(firsts, starts, side="right") - 1, _mixed((total[ends] - total[starts]) * down[starts])


def run_counts(texts: list[str | None], length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash (48 bits) and count of each distinct run of ``length`` words, in that order.

    A text with fewer words has a single run of all of them; one without words has none.
    """
    owner, words = word_hashes(texts)
    n = len(words)
    inside = np.zeros(n, bool)
    if n >= length:
        inside[: n - length + 1] = owner[: n - length + 1] == owner[length - 1 :]
    # The start of a short text stands for its only run; words of the next text don't count.
    sizes = np.bincount(owner, minlength=len(texts)) if n else np.zeros(len(texts), int)
    firsts = np.cumsum(sizes) - sizes
    inside[firsts[(sizes > 0) & (sizes < length)]] = True
    at = np.flatnonzero(inside)
    combined = np.zeros(len(at), np.uint64)
    for step in range(length):
        there = np.minimum(at + step, max(n - 1, 0))
        same = (at + step < n) & (owner[there] == owner[at])
        combined = _mixed(combined * np.uint64(_ODD) + np.where(same, words[there], np.uint64(step)))
    keys = owner[at].astype(np.uint64) << _DOC_SHIFT | combined >> np.uint64(16)
    keys.sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    first = np.flatnonzero(new)
    keys = keys[first]
    return (keys >> _DOC_SHIFT).astype(np.int64), keys & np.uint64(2**48 - 1), np.diff(first, append=len(new))


def bag_signatures(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, n: int, components: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags; a bag without items has infinite values."""
    weight = np.bincount(owner, counts, n)
    first_at = np.full(n * components, np.inf)
    # By this time each component of a bag has had a point, but for one bag in fifty.
    limit = np.divide(np.log(components) + 4, components * weight, out=np.zeros(n), where=weight > 0)
    # Strips of weight levels: [0, 1), [1, 2), [2, 4), [4, 8) and so on, as far as the count reaches.
    strips = [(owner, items, np.zeros(len(items)), np.ones(len(items)), counts)]
    level = 1
    while len(more := np.flatnonzero(counts > level)):
        ones = np.ones(len(more))
        strips.append((owner[more], items[more], ones * level, ones * level, counts[more]))
        level *= 2
    of, item, low, width, count = (np.concatenate(column) for column in zip(*strips, strict=True))
    seed = _mixed(item + (np.log2(low + 1) * 2 + 1).astype(np.uint64) * np.uint64(_ODD))
    waiting = np.flatnonzero(weight > 0)
    while len(waiting):
        going = np.flatnonzero(np.isin(of, waiting)) if len(waiting) < n else np.arange(len(of))
        time, step = np.zeros(len(going)), 0
        while len(going):
            step += 1
            draw = _mixed(seed[going] + np.uint64(step * 0xD1B54A32D192ED03 % 2**64))
            time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (width[going] * components)
            early = time <= limit[of[going]]
            going, time, draw = going[early], time[early], _mixed(draw[early])
            height = low[going] + (draw >> np.uint64(32)) * 2.0**-32 * width[going]
            counted = height < count[going]
            slot = of[going] * components + ((draw & np.uint64(2**32 - 1)) % np.uint64(components)).astype(np.int64)
            np.minimum.at(first_at, slot[counted], time[counted])
        open_ = np.isinf(first_at.reshape(n, components)[waiting]).any(axis=1)
        waiting = waiting[open_]
        limit[waiting] *= 2
    return first_at.reshape(n, components)


def _fingerprints(entries: np.ndarray, sizes: np.ndarray) -> list[int | None]:
    """A number for each bag from hashes of its entries, the same for equal bags; None for an empty one."""
    ends = np.cumsum(sizes)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(entries))])
    prints = _mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
    return [int(p) if size else None for p, size in zip(prints, sizes, strict=True)]


def bags(texts: list[str | None]) -> dict[str, object]:
    """Of each text: a fingerprint of its words, and its bag of word runs.

    The bag holds a sorted 32-bit hash for every occurrence: the second occurrence of a run has another
    one than the first, so that bags can be compared as sets. A text without words has no fingerprint.
    """
    return _bags(*run_counts(texts), len(texts))


def _bags(owner: np.ndarray, items: np.ndarray, counts: np.ndarray, n: int) -> dict[str, object]:
    each = np.repeat(np.arange(len(items)), counts)
    occurrence = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    entries = _mixed(items[each] + occurrence.astype(np.uint64) * np.uint64(_ODD))
    keys = np.sort(owner[each].astype(np.uint64) << np.uint64(32) | entries >> np.uint64(32))
    hashes = (keys & np.uint64(2**32 - 1)).astype(np.uint32)
    sizes = np.bincount(owner, counts, n).astype(np.int64)
    ends = np.cumsum(sizes)
    return {"node": _fingerprints(entries, sizes), "bag": [hashes[end - size : end].tobytes() for end, size in zip(ends, sizes, strict=True)]}


def sketch(texts: list[str | None]) -> dict[str, object]:
    """Of each text: the fingerprint and length of its bag, its bands, and its marks.

    A text without words has no fingerprint and no bands. The marks are a byte for each component of
    the signature.
    """
    owner, items, counts = run_counts(texts)
    n = len(texts)
    values = bag_signatures(owner, items, counts, n).view(np.uint64).reshape(n, BANDS, BAND_SIZE)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
    for column in range(BAND_SIZE):
        bands = _mixed(bands * np.uint64(_ODD) + values[:, :, column])
    marks = (_mixed(values) >> np.uint64(56)).astype(np.uint8)
    found = _bags(owner, items, counts, n)
    return {
        "node": found["node"],
        "bytes": [len(bag) for bag in found["bag"]],
        "bands": [row if node is not None else None for row, node in zip(bands.view(np.int64), found["node"], strict=True)],
        "marks": [row.tobytes() for row in marks],
    }


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def _alike(pairs: DataFrame, nodes: DataFrame, column: str, alike: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose values of ``column`` are ``alike``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Python's view of one pair at a time.
            good = [alike(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    of_b = nodes.select(F.col("node").alias("b"), F.col(column).alias("of_b"))
    of_a = nodes.select(F.col("node").alias("a"), F.col(column).alias("of_a"))
    return cut_lineage(pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long"))


def _verified(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes whose bags are similar enough; the long bags are only fetched for likely pairs."""

    def likely(a: bytes, b: bytes) -> bool:
        return int((np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).sum()) >= LEAST_AGREEING

    def similar(a: bytes, b: bytes) -> bool:
        return min(len(a), len(b)) >= least * max(len(a), len(b)) and similarity(a, b) >= least

    left = _alike(pairs, nodes, "marks", likely)
    return left if left.isEmpty() else _alike(left, nodes, "bag", similar)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie every node in a task's links to the smallest node that these links connect it with."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = above[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = [node for node in above if top(node) != node]
    yield pa.RecordBatch.from_pydict({"root": pa.array([top(n) for n in nodes], pa.int64()), "node": pa.array(nodes, pa.int64())})


def connected_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, once for each node of the links (``a``, ``b``).

    Each pass first reduces the links of a task to stars. A root that another star has as a
    node then hands its nodes on, and two roots of one node are linked, until neither occurs.
    Links are spread evenly, whatever the number of a node's neighbours.
    """
    edges, open_ = links.select("a", "b"), True
    while open_:
        stars = cut_lineage(edges.hint("rebalance").mapInArrow(_stars, "root long, node long"))
        least = cut_lineage(stars.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n")))
        of_root = least.select(F.col("node").alias("root"), F.col("least").alias("higher"))
        moved = stars.join(of_root, "root", "left").select(F.coalesce("higher", "root").alias("a"), F.col("node").alias("b"), F.col("higher").isNotNull().alias("moved"))
        shared = stars.join(least.where("n > 1"), "node").where("root > least").select(F.col("least").alias("a"), F.col("root").alias("b"), F.lit(True).alias("moved"))
        edges = cut_lineage(moved.union(shared))
        open_ = not edges.where("moved").isEmpty()
    # Several tasks may have found the same star; ``least`` has each of its nodes once.
    return least.select("node", F.col("least").alias("root")).union(least.select("least", "least").distinct())


def _cells(members: DataFrame, classes: DataFrame, cell_bytes: int) -> DataFrame:
    """The members of buckets with several classes, dealt to cells that hold all pairs of different classes.

    Members outside a bucket's largest class seek partners among all its members. Both sides are
    cut into parts of about ``cell_bytes``, and each pair of parts is a cell.
    """
    placed = cut_lineage(members.join(classes, "node", "left").select("bucket", "node", "bytes", F.coalesce("root", "node").alias("root")))
    sizes = placed.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("bytes", "root")).alias("main")
    buckets = sizes.groupBy("bucket").agg(largest, F.sum("bytes").alias("all"), F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = lambda size: F.ceil(size / cell_bytes).cast("int")
    buckets = buckets.select("bucket", F.col("main.root").alias("main"), parts(F.col("all")).alias("parts"), parts(F.col("all") - F.col("main.bytes")).alias("seeking"))
    dealt = placed.join(buckets, "bucket").withColumns(
        {
            "outside": F.col("root") != F.col("main"),
            "row": F.pmod(F.xxhash64("node", F.lit(1)), "seeking"),
            "column": F.pmod(F.xxhash64("node", F.lit(2)), "parts"),
        }
    )
    met = "transform(sequence(0, seeking - 1), r -> struct(r AS row, column AS column, outside AND r = row AS seeks, true AS met))"
    seeks = "transform(filter(sequence(0, parts - 1), c -> outside AND c != column), c -> struct(row AS row, c AS column, true AS seeks, false AS met))"
    typed = "array<struct<row:int,column:int,seeks:boolean,met:boolean>>"
    return dealt.select("bucket", "node", "root", F.explode(F.expr(f"concat(cast({met} AS {typed}), cast({seeks} AS {typed}))")).alias("cell")).select("bucket", "node", "root", "cell.*")


def cell_links(cell: pa.Table, least: float) -> pa.Table:
    """Links that join all similar members (``seeks`` with ``met``) of different classes in a cell.

    A pair that also shares an earlier band is left to that band's bucket.
    """
    seeks, met = (cell[name].to_numpy(zero_copy_only=False) for name in ("seeks", "met"))
    node, root = cell["node"].to_numpy(), cell["root"].to_numpy().copy()
    marks = np.frombuffer(b"".join(cell["marks"].to_pylist()), np.uint8).reshape(-1, COMPONENTS)
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    earlier = bands[:, : int(np.argmax(bands[0] == cell["bucket"][0].as_py()))]
    bags = cell["bag"].to_pylist()
    size = np.array([len(bag) // 4 for bag in bags])
    ends = np.cumsum(size)
    links: list[tuple[int, int]] = []
    entries = held = None
    for i in np.flatnonzero(seeks):
        likely = met & (root != root[i]) & (np.minimum(size, size[i]) >= least * np.maximum(size, size[i]))
        likely[likely] = (marks[likely] == marks[i]).sum(axis=1) >= LEAST_AGREEING
        likely[likely] = ~(earlier[likely] == earlier[i]).any(axis=1)
        if not likely.any():
            continue
        if entries is None:
            values, entries = np.unique(np.frombuffer(b"".join(bags), np.uint32), return_inverse=True)
            held = np.zeros(len(values), np.int32)
        own = entries[ends[i] - size[i] : ends[i]]
        held[own] = 1
        shared = np.add.reduceat(held[entries], ends - size)
        held[own] = 0
        for j in np.flatnonzero(likely & (shared >= least * (size + size[i] - shared))):
            if root[j] != root[i]:
                links.append((int(node[i]), int(node[j])))
                root[root == root[j]] = root[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = LEAST_SIMILARITY, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest id in its class of near duplicates.

    Two documents are linked when the weighted Jaccard similarity of their runs of five words
    is at least ``least``; classes are the connected components. Texts with the same words are
    always in one class. A document without words or without any partner is a class of its own
    (``class_id`` is its id). Repeated rows are each returned.

    Each text is first compared with the smallest one of each bucket that it is in. Then all texts
    of a bucket that are still in different classes are compared, in cells of about ``cell_bytes``.
    The bands find documents of similarity 0.8 and above, so a lower ``least`` is an error.
    """
    if least < LEAST_SIMILARITY:
        raise ValueError(f"least must be at least {LEAST_SIMILARITY}, as less similar documents may share no band: {least}")
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/sketches-{uuid.uuid4().hex}"
    per_document(docs, [F.col(doc_id).alias("id")], text, "node long, bytes long, bands array<long>, marks binary", sketch).write.parquet(path)
    sketches = spark.read.parquet(path)
    known = sketches.where(F.col("node").isNotNull())
    places = known.select("node", "bands", "bytes").dropDuplicates(["node"]).select("node", "bytes", F.explode("bands").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = cut_lineage(places.join(shared.select("bucket", "first"), "bucket"))
    contested = known.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).select("node", "id", "bands", "marks")
    # Few texts meet another one in a bucket; only their bags are needed, so only these are made and moved.
    wanted = contested.select(F.col("id").alias("wanted")).distinct()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    held = per_document(texts, [], "text", "node long, bag binary", bags).dropDuplicates(["node"])
    nodes = cut_lineage(contested.drop("id").join(held, "node"))
    nearest = members.where("node != first").groupBy("node", "first").count().select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = _verified(nearest, nodes, least)
    cells = _cells(members, connected_classes(links), cell_bytes).join(nodes, "node")
    found = cells.groupBy("bucket", "row", "column").applyInArrow(lambda cell: cell_links(cell, least), "a long, b long")
    classes = cut_lineage(connected_classes(links.union(cut_lineage(found))))
    rooted = sketches.select("id", "node").join(classes, "node", "left").select("id", F.coalesce("root", "node").alias("root"))
    smallest = cut_lineage(rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("class_id")))
    return rooted.join(smallest, "root", "left").select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest id.

    Rows without an id are all kept, and so are texts without words, once for each id. One id with
    different texts counts as different documents. Of several rows with the kept id and text one stays.
    """
    key, gone = unused_name(docs, "key"), unused_name(docs, "gone")
    keyed = docs.withColumn(key, F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))))
    classes = cut_lineage(duplicate_classes(keyed, key, text))
    removed = classes.where("doc_id != class_id").select(F.col("doc_id").alias(gone)).distinct()
    kept = keyed.join(removed, F.col(key) == F.col(gone), "left_anti")
    repeated = classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias(gone)).count().where("count > 1").select(gone)
    if not repeated.isEmpty():
        again = kept.join(repeated, F.col(key) == F.col(gone), "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, F.col(key) == F.col(gone), "left_anti").unionByName(again)
    return kept.drop(key)


def document_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return duplicate_classes(read_table(spark, location, "documents"))
