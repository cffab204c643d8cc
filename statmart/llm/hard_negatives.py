"""Hard negatives for training an embedding model, found through an inverted multi-index.

Both halves of the vectors have a codebook of their own; a pair of codes is a cell. The score of an
anchor with any member of a cell is at most the sum of two bounds, one per half: the score with the
code, and the anchor's length times the code's radius. A heap over both sorted lists of bounds visits
the cells from the most promising one, and stops once what was found is certain to be the best.

Cells are gathered into shards of about equal size, large cells cut into several. A task searches one
shard for a block of anchors, so neither a frequent vector nor a large table fills a task.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.session import shared_dir

# Scores are inner products of whole numbers: each component times SCALE, rounded down.
SCALE = 256
CODES = 16
# The codebooks are fitted to at most so many rows; every row is indexed.
SAMPLE_ROWS = 16_384
FIT_ROUNDS = 8
SHARD_ROWS = 4_096
BLOCK_ANCHORS = 2**16
# Scores computed at a time, to bound the memory of a task.
CELL_SCORES = 2**20

HITS = "anchor_id long, window int, id long, score long"


def whole(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of components as rows of whole numbers, short ones filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size))
    out[np.arange(size) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


@dataclass(frozen=True)
class Codebook:
    """Codes of one half of the vectors; ``radii`` are the largest distances of their members."""

    codes: np.ndarray
    radii: np.ndarray

    def nearest(self, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and distance of the code nearest to each row."""
        code = ((self.codes**2).sum(1) - 2 * half @ self.codes.T).argmin(1)
        return code, np.sqrt(((half - self.codes[code]) ** 2).sum(1))

    def bounds(self, half: np.ndarray) -> np.ndarray:
        """The most that a member of each code can add to the score of one anchor."""
        return self.codes @ half + np.sqrt(half @ half) * self.radii


def fit_codebook(sample: np.ndarray, codes: int) -> Codebook:
    """k-means from evenly spaced rows of the sample."""
    book = Codebook(sample[np.linspace(0, len(sample) - 1, min(codes, len(sample))).astype(int)], np.zeros(0))
    for _ in range(FIT_ROUNDS):
        code, _ = book.nearest(sample)
        members = [sample[code == c] for c in range(len(book.codes))]
        book = Codebook(np.array([m.mean(0) if len(m) else old for m, old in zip(members, book.codes, strict=True)]), book.radii)
    return book


def visit_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Bound and codes of every cell, the highest sum of both halves' bounds first."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap = [(-first[one[0]] - second[two[0]], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(one[i]), int(two[j])
        if j + 1 < len(two):
            heapq.heappush(heap, (-first[one[i]] - second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-first[one[i + 1]] - second[two[0]], i + 1, 0))


def search_shard(rows: pa.Table, visits: pa.Table, same_label: bool, k: int, size: int) -> pa.Table:
    """The ``k`` best rows of a shard in each window of each anchor; of equal scores the smaller ids.

    All anchors take their next cell at the same time. A window is left when the cell's bound is below
    its lowest score or the ``k``-th best one found.
    """
    empty = pa.table({"anchor_id": [], "window": [], "id": [], "score": []}).cast(pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))
    if not len(rows) or not len(visits):
        return empty
    rows = rows.sort_by([("cell", "ascending"), ("id", "ascending")])
    vectors, ids, labels, cells = whole(rows["vector"], size), *(rows[name].to_numpy() for name in ("id", "label", "cell"))
    # Copies of a row count once; they stand together, as they share cell and id.
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(1)
    vectors, ids, labels, cells = vectors[new], ids[new], labels[new], cells[new]
    # A key orders rows by score, then by falling id.
    shift = len(ids).bit_length()
    by_id = np.argsort(-ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[by_id] = np.arange(len(ids))

    anchors, own, own_label = whole(visits["vector"], size), visits["id"].to_numpy(), visits["label"].to_numpy()
    windows = visits["windows"].to_pylist()
    of = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    number = np.concatenate([np.arange(len(w)) for w in windows])
    low, high = (np.array([window[side] for w in windows for window in w], np.int64) for side in ("low", "high"))
    route, bounds = visits["cells"].to_pylist(), visits["bounds"].to_pylist()
    nothing = np.iinfo(np.int64).min
    best = np.full((len(of), k), nothing)
    for step in range(max(map(len, route))):
        next_bound = np.array([b[step] if step < len(b) else -np.inf for b in bounds])
        seeking = np.flatnonzero(next_bound[of] >= np.maximum(low, best[:, 0] >> shift))
        if not len(seeking):
            break
        next_cell = np.array([c[step] if step < len(c) else -1 for c in route])[of[seeking]]
        for cell in np.unique(next_cell):
            start, end = np.searchsorted(cells, [cell, cell + 1])
            asking = seeking[next_cell == cell]
            for who in np.array_split(asking, 1 + len(asking) * (end - start) // CELL_SCORES):
                score = (anchors[of[who]] @ vectors[start:end].T).astype(np.int64)
                fits = (labels[start:end] == own_label[of[who], None]) == same_label
                fits &= (ids[start:end] != own[of[who], None]) & (score >= low[who, None]) & (score <= high[who, None])
                keys = np.where(fits, (score << shift) + place[start:end], nothing)
                best[who] = np.partition(np.concatenate([best[who], keys], axis=1), -k, axis=1)[:, -k:]
    unit, slot = np.nonzero(best != nothing)
    key = best[unit, slot]
    return pa.table([own[of[unit]], number[unit], ids[by_id[key & ((1 << shift) - 1)]], key >> shift], names=empty.schema.names).cast(empty.schema)


class MultiIndex:
    """Rows (``id``, ``label``, ``vector``, ``anchor``) by cell, stored in the shared folder."""

    def __init__(self, rows: DataFrame, codes: int = CODES):
        spark = rows.sparkSession
        counted = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        self.size = size = max(counted[1] or 0, 2)
        self.half = half = size // 2
        # A few rows more than needed, so that the limit is met in spite of chance.
        share = min(1.0, 1.2 * SAMPLE_ROWS / max(counted[0], 1))
        drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(2**30)) < int(share * 2**30)).select("id", "label", "vector").limit(SAMPLE_ROWS).toArrow()
        _, once = np.unique(drawn["id"].to_numpy(), return_index=True)
        self.sample = whole(drawn["vector"], size)[once]
        self.sample_ids, self.sample_labels = drawn["id"].to_numpy()[once], drawn["label"].to_numpy()[once]
        known = self.sample if len(self.sample) else np.zeros((1, size))
        books = [fit_codebook(known[:, :half], codes), fit_codebook(known[:, half:], codes)]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = whole(batch.column("vector"), size)
                (one, near), (two, close) = books[0].nearest(vectors[:, :half]), books[1].nearest(vectors[:, half:])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(one * codes + two, pa.int32()), pa.array(near), pa.array(close)], names=[*batch.schema.names, "cell", "near", "close"])

        path = f"{shared_dir(spark)}/vectors-{uuid.uuid4().hex}"
        element = rows.schema["vector"].dataType.simpleString()
        rows.mapInArrow(place, f"id long, label long, vector {element}, anchor boolean, cell int, near double, close double").write.parquet(path)
        self.rows = spark.read.parquet(path)
        found = self.rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"), F.max("near").alias("near"), F.max("close").alias("close")).collect()
        self.blocks = -(-sum(cell.anchors for cell in found) // BLOCK_ANCHORS)
        radii = [np.zeros(len(book.codes)) for book in books]
        self.shards: dict[int, tuple[int, int]] = {}  # first shard and number of shards of each cell
        shard = filled = 0
        for cell in sorted(found, key=lambda cell: cell.cell):
            for side, (code, distance) in enumerate(((cell.cell // codes, cell.near), (cell.cell % codes, cell.close))):
                radii[side][code] = max(radii[side][code], distance)
            if filled and filled + cell.n > SHARD_ROWS:
                shard, filled = shard + 1, 0
            parts = -(-cell.n // SHARD_ROWS)
            self.shards[cell.cell] = (shard, parts)
            shard, filled = (shard + parts, 0) if parts > 1 else (shard, filled + cell.n)
        self.codes = codes
        self.books = [Codebook(book.codes, r) for book, r in zip(books, radii, strict=True)]

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``anchor_id``, ``window``, ``id`` and ``score`` of the ``k`` best rows of each window of each anchor.

        ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, a list of the lowest and highest scores wanted.
        """
        books, shards, codes, half, size, blocks = self.books, self.shards, self.codes, self.half, self.size, self.blocks
        sample, sample_ids, sample_labels = self.sample, self.sample_ids, self.sample_labels

        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The cells that an anchor has to visit, by shard."""
            for batch in batches:
                visits = []
                vectors = whole(batch.column("vector"), size)
                for vector, windows, own, label in zip(vectors, batch.column("windows").to_pylist(), *(batch.column(n).to_pylist() for n in ("id", "label")), strict=True):
                    least = min(window["low"] for window in windows)
                    if len(windows) == 1:
                        # The sample's k-th best score in the window: all k best ones are at least as good.
                        scores = sample[((sample_labels == label) == same_label) & (sample_ids != own)] @ vector
                        scores = scores[(scores >= least) & (scores <= windows[0]["high"])]
                        least = max(least, np.partition(scores, -k)[-k]) if len(scores) >= k else least
                    route: dict[int, tuple[list[int], list[float]]] = {}
                    for bound, one, two in visit_cells(books[0].bounds(vector[:half]), books[1].bounds(vector[half:])):
                        # Scores are whole numbers, so half a point covers any rounding.
                        if bound + 0.5 < least:
                            break
                        if (cell := one * codes + two) in shards:
                            start, parts = shards[cell]
                            for shard in range(start, start + parts):
                                cells, bounds = route.setdefault(shard, ([], []))
                                cells.append(cell)
                                bounds.append(bound + 0.5)
                    visits.append([{"shard": shard, "cells": cells, "bounds": bounds} for shard, (cells, bounds) in route.items()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, VISITS)], names=[*batch.schema.names, "visits"])

        element = self.rows.schema["vector"].dataType.simpleString()
        planned = anchors.select("id", "label", "vector", "windows").mapInArrow(
            plan, f"id long, label long, vector {element}, windows array<struct<low:long,high:long>>, visits array<struct<shard:int,cells:array<int>,bounds:array<double>>>"
        )
        block = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).alias("block")
        visits = planned.select("id", "label", "vector", "windows", block, F.inline("visits"))
        places = [shards.get(cell, (0, 1)) for cell in range(codes**2)]
        start, parts = (F.array(*map(F.lit, side))[F.col("cell")] for side in zip(*places, strict=True))
        shard = (start + F.pmod(F.xxhash64("id"), parts)).cast("int").alias("shard")
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))).alias("block")
        rows = self.rows.select("id", "label", "vector", "cell", shard, every_block)
        found = rows.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInArrow(lambda r, v: search_shard(r, v, same_label, k, size), HITS)
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


VISITS = pa.list_(pa.struct([("shard", pa.int32()), ("cells", pa.list_(pa.int32())), ("bounds", pa.list_(pa.float64()))]))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    codes: int = CODES,
) -> DataFrame:
    """The best rows of other labels that score almost as well as each positive of each anchor.

    An anchor's positives are the ``positives`` best other rows of its label. For each, the best
    ``negatives`` rows of other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Of equal scores the smaller id comes first.

    Rows with a NULL id, label, vector or component, or one that isn't finite, take no part. Shorter
    vectors are filled up with zeros. Copies of a row count once; of different anchors with one id the
    smallest counts. Scores are exact below 2 ** 45.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(embedding).isNotNull() & finite
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    index = MultiIndex(rows, codes)
    anchors = index.rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anything = window(F.lit(-(2**46)), F.lit(2**46))
    near = index.best(anchors.withColumn("windows", F.array(anything)), True, positives)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    share = lambda score, percent: score * F.lit(percent) / 100
    windows = F.transform("positives", lambda p: window(F.ceil(share(p["score"], least_percent)), F.floor(share(p["score"], most_percent))))
    wanted = anchors.join(near, anchors["id"] == near["anchor_id"]).withColumn("windows", windows)
    found = index.best(wanted, False, negatives)
    positive = F.element_at("positives", F.col("window") + 1)
    return found.join(near, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )
