"""Equi-joins of facts to lookup tables.

A lookup table is broadcast only after its size was checked: :func:`bounded` counts at
most ``limit + 1`` of its rows (one small job, remembered per plan and input size) and
hints a broadcast when the table is within the bound; a larger table is joined with a
shuffle instead. The check matters because Spark estimates a dimension that is itself
the result of a join as the product of its inputs' sizes, and would otherwise shuffle the
fact side to sort-merge it. Literal tables of a fixed number of rows are broadcast
directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every task: narrow dimensions of this many rows take
# a few megabytes.
BROADCAST_ROW_LIMIT = 100_000

_CHECKED_ROWS: dict[tuple, int] = {}


def checked_rows(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` capped at ``limit + 1`` (enough to decide the bound)."""
    # Spark's size estimate follows the files' sizes, so a table that grew is counted again.
    size = str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    key = (df.semanticHash(), size, limit)
    if key not in _CHECKED_ROWS:
        _CHECKED_ROWS[key] = df.limit(limit + 1).count()
    return _CHECKED_ROWS[key]


def bounded(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if checked_rows(df, limit) <= limit else df


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column | str, str]],
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """Left lookup of ``columns`` (dim name, output name) where each fact key equals a dim key.

    ``on`` pairs a fact expression with a dimension column. Plain equality: a NULL key
    never matches, so it yields NULL labels. Duplicate dimension keys duplicate facts.
    """
    tag = f"__lk{abs(hash(tuple(o for _, o in columns))) % 10**8}"
    right_cols = []
    conds = []
    for i, (fact_expr, dim_col) in enumerate(on):
        key = f"{tag}_k{i}"
        right_cols.append(F.col(dim_col).alias(key))
        left_expr = F.col(fact_expr) if isinstance(fact_expr, str) else fact_expr
        conds.append((left_expr, key))
    right_cols += [F.col(src).alias(dst) for src, dst in columns]
    right = bounded(dim.select(*right_cols))
    cond = None
    for left_expr, key in conds:
        c = left_expr == right[key]
        cond = c if cond is None else cond & c
    joined = facts.join(right, cond, "left")
    return joined.drop(*[key for _, key in conds])


def attach_level(facts: DataFrame, catalogue: DataFrame, fact_key: str, cat_key: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner join to the catalogue: facts with a NULL or uncatalogued key are dropped."""
    right = bounded(catalogue.select(F.col(cat_key).alias("__cat_key"), *[F.col(s).alias(d) for s, d in columns]))
    return facts.join(right, F.col(fact_key) == right["__cat_key"], "inner").drop("__cat_key")


def flag_members(df: DataFrame, key: str, members: DataFrame, member_key: str, flag: str) -> DataFrame:
    """Add a boolean, never NULL, that is true when ``key`` appears among the members."""
    m = bounded(members.select(F.col(member_key).alias("__member")).where(F.col("__member").isNotNull()).distinct())
    joined = df.join(m, df[key] == m["__member"], "left")
    return joined.withColumn(flag, F.col("__member").isNotNull()).drop("__member")


def resolve_names(df: DataFrame, normalized: Column, aliases: DataFrame, name_col: str, code_col: str, out_name: str, out_code: str) -> DataFrame:
    """Add the normalized text and the code of the alias that equals it exactly.

    The alias table is a literal list of fixed size, so it is broadcast. Unmatched or
    NULL text keeps its row with a NULL code.
    """
    with_norm = df.withColumn(out_name, normalized)
    right = aliases.select(F.col(name_col).alias("__alias"), F.col(code_col).alias(out_code))
    joined = with_norm.join(F.broadcast(right), with_norm[out_name] == right["__alias"], "left")
    return joined.drop("__alias")
