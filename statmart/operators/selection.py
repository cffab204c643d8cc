"""Dashboard selections: AND of one IN-list per filter, empty lists filter nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.text import contains_ignore_case


def selection_predicate(selection: Mapping[str, Sequence[Any]], exclude: Sequence[str] = ()) -> Column | None:
    """Conjunction of ``col IN (values)`` for every non-empty selected list.

    NULL never matches a list. Filters named in ``exclude`` are skipped (a chart that
    opts out of a filter).
    """
    pred = None
    for col, values in selection.items():
        if col in exclude or not values:
            continue
        c = F.col(col).isin(list(values))
        pred = c if pred is None else pred & c
    return pred


def apply_selection(df: DataFrame, selection: Mapping[str, Sequence[Any]], exclude: Sequence[str] = ()) -> DataFrame:
    pred = selection_predicate(selection, exclude)
    return df if pred is None else df.where(pred)


def search_rows(df: DataFrame, columns: Sequence[str], text: str | None) -> DataFrame:
    """Rows where any of the columns contains ``text`` ignoring case; empty text keeps all."""
    if not text:
        return df
    pred = None
    for c in columns:
        p = contains_ignore_case(c, text)
        pred = p if pred is None else pred | p
    return df.where(pred)


def select_level(df: DataFrame, level_col: str, level: str) -> DataFrame:
    """Keep the publisher's own totals for one geographic level."""
    return df.where(F.col(level_col) == level)


def drop_flagged(df: DataFrame, required: str, flags: Sequence[str]) -> DataFrame:
    """Keep rows with ``required`` set and every flag false; a NULL flag drops the row."""
    pred = F.col(required).isNotNull()
    for f in flags:
        pred = pred & ~F.col(f)
    return df.where(pred)
