"""Sorting, limits, paging and per-key ranking.

Ascending sorts put NULL last, as SQL engines commonly do and as the charts expect;
every limit is preceded by a total order (metric, then the group keys) so results are
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys(asc: Sequence[str] = (), desc: Sequence[str] = (), order: Sequence[tuple[str, bool]] | None = None) -> list[Column]:
    """Sort expressions: ascending NULLs last, descending NULLs last.

    ``order`` gives (column, descending) pairs in priority order; otherwise all ``desc``
    columns come first, then ``asc``.
    """
    if order is None:
        order = [(c, True) for c in desc] + [(c, False) for c in asc]
    return [F.desc_nulls_last(c) if d else F.asc_nulls_last(c) for c, d in order]


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int) -> DataFrame:
    """First ``k`` rows in a total order; planned as a partial top-k per partition."""
    return df.orderBy(*sort_keys(order=order)).limit(k)


def numbered(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row in the order (for bounded inputs only)."""
    w = Window.orderBy(*sort_keys(order=order))
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def page(df: DataFrame, order: Sequence[tuple[str, bool]], number: int, size: int = 100) -> DataFrame:
    """Rows ``size*(number-1)+1`` to ``size*number`` in the order, with their position.

    Only the first ``size*number`` rows are kept (a partial top-k per partition) before
    they are numbered in one ordered window, so the numbering task holds at most that
    many rows whatever the input's size; a page past the end is empty.
    """
    if number < 1:
        raise ValueError("page numbers start at 1")
    lo, hi = size * (number - 1) + 1, size * number
    n = numbered(top_k(df, order, hi), order)
    return n.where((F.col("row_number") >= lo) & (F.col("row_number") <= hi))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (a total order avoids arbitrary ties)."""
    w = Window.partitionBy(*key).orderBy(*sort_keys(order=order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rank_within(df: DataFrame, key: Sequence[str], order: Sequence[tuple[str, bool]], k: int, name: str) -> DataFrame:
    """Gapless 1..n position inside each key, keeping the first ``k`` rows of each.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows before the shuffle,
    so a hot key never moves more than ``k`` rows per input partition.
    """
    w = Window.partitionBy(*key).orderBy(*sort_keys(order=order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def order_by_total(df: DataFrame, axis: str, metric: str, name: str) -> DataFrame:
    """Add the sum of ``metric`` over each ``axis`` value (computed on an aggregate)."""
    return df.withColumn(name, F.sum(metric).over(Window.partitionBy(axis)))
