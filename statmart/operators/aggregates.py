"""Grouped aggregates used by charts and dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns (NULL is a value of its own)."""
    return df.select(*columns).distinct()


def distinct_options(df: DataFrame, options: Mapping[str, Column]) -> DataFrame:
    """Distinct non-NULL values of several expressions as (``filter_name``, ``option_value``) rows.

    The input is read once: each row yields one pair per expression, with the value as text.
    """
    pairs = [F.struct(F.lit(name).alias("filter_name"), value.cast("string").alias("option_value")) for name, value in options.items()]
    return df.select(F.inline(F.array(*pairs))).where(F.col("option_value").isNotNull()).distinct()


def total(df: DataFrame, metric: str, name: str) -> DataFrame:
    """One-row global sum; NULL when no row is kept."""
    return df.agg(F.sum(metric).cast("double").alias(name))


def aggregate(df: DataFrame, group_by: Sequence[str], metric: str, name: str, func: str = "sum") -> DataFrame:
    """Grouped aggregate with map-side partial aggregation (sum, count, min, max, avg)."""
    fn = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "count": F.count}[func]
    out = fn(metric)
    if func == "sum":
        out = out.cast("double")
    return df.groupBy(*group_by).agg(out.alias(name))


def count_rows(df: DataFrame, group_by: Sequence[str] = (), name: str = "row_count") -> DataFrame:
    """COUNT(*) overall or per group."""
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def ordered_text(df: DataFrame, order_cols: Sequence[str], value_col: str):
    """Aggregate expression: the values in ascending order (NULLs last) as an array.

    The input must already be small (a capped chart result); the rows are sorted inside
    one aggregate buffer.
    """
    key = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order_cols], F.col(value_col).alias("v"))
    return F.transform(F.sort_array(F.collect_list(key)), lambda x: x["v"])
