"""Declarative data-quality checks, evaluated in as few passes as possible.

A check counts offending rows or values and passes when the count is zero:

* ``not_null``: rows where the column is NULL;
* ``unique``: distinct non-NULL values occurring more than once;
* ``accepted_values``: distinct non-NULL values outside the accepted list;
* ``relationships``: child rows whose non-NULL value has no equal parent value.

All ``not_null`` and ``accepted_values`` checks of one table share a single aggregate
pass; each ``unique`` check is one grouped count and each ``relationships`` check one
anti join against the (small) parent key set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.operators.lookups import bounded

NOT_NULL, UNIQUE, ACCEPTED, RELATIONSHIPS = "not_null", "unique", "accepted_values", "relationships"
ERROR, WARN = "error", "warn"

RESULT_COLUMNS = ("table_name", "check_name", "column_name", "severity", "failures", "passed")


@dataclass(frozen=True)
class Check:
    table: str
    kind: str
    column: str
    severity: str = ERROR
    values: tuple = ()
    parent: tuple[str, str] | None = None  # (parent table, parent column)
    extra: dict = field(default_factory=dict, compare=False, hash=False)


def _result_rows(items: Sequence[tuple[Check, Column]], source: DataFrame) -> DataFrame:
    """One aggregate over ``source`` and one result row per (check, failure count) item.

    Items may come from several tables that share the same source; each row names its
    own check's table.
    """
    agg = source.agg(*[expr.cast("bigint").alias(f"__c{i}") for i, (_, expr) in enumerate(items)])
    rows = ", ".join(
        f"'{c.table}', '{c.kind}', '{c.column}', '{c.severity}', coalesce(`__c{i}`, 0L)" for i, (c, _) in enumerate(items)
    )
    return agg.selectExpr(f"stack({len(items)}, {rows}) AS (table_name, check_name, column_name, severity, failures)")


def single_pass_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame | None:
    """not_null and accepted_values checks over one source as one aggregate."""
    items = []
    for c in checks:
        col = F.col(c.column)
        if c.kind == NOT_NULL:
            items.append((c, F.count_if(col.isNull())))
        elif c.kind == ACCEPTED:
            items.append((c, F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(c.values)), col))))
    return _result_rows(items, df) if items else None


def unique_check(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Uniqueness of one column, reported for each of ``checks`` (same column, same source)."""
    column = checks[0].column
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return _result_rows([(c, F.count(F.lit(1))) for c in checks], dup)


def relationship_check(child: DataFrame, parent: DataFrame, c: Check) -> DataFrame:
    orphans = orphan_rows(child, parent, c.column, c.parent[1])
    return _result_rows([(c, F.count(F.lit(1)))], orphans)


def orphan_rows(child: DataFrame, parent: DataFrame, column: str, parent_column: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row holds."""
    keys = bounded(parent.select(F.col(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct())
    rows = child.where(F.col(column).isNotNull())
    return rows.join(keys, rows[column] == keys["__parent_key"], "left_anti")


def run_checks(tables: Callable[[str], DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Every check as one lazy DataFrame; one result row per check with its failure count.

    ``tables`` returns the DataFrame of a table name (a built model or a stored table).
    """
    return union_all(check_frames(tables, checks)).withColumn("passed", F.col("failures") == 0)


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def check_frames(tables: Callable[[str], DataFrame], checks: Sequence[Check]) -> list[DataFrame]:
    """One small result DataFrame per checked source (each an independent Spark job).

    Tables that resolve to the same DataFrame (a mart that is its intermediate model
    unchanged) are one source: their not-null and accepted-value checks share one
    aggregate and an identical uniqueness check runs once.
    """
    sources: dict[int, tuple[DataFrame, list[Check]]] = {}
    for c in checks:
        df = tables(c.table)
        sources.setdefault(id(df), (df, []))[1].append(c)
    frames = []
    for df, cs in sources.values():
        parts = []
        single = single_pass_checks(df, cs)
        if single is not None:
            parts.append(single)
        unique_by_column: dict[str, list[Check]] = {}
        for c in cs:
            if c.kind == UNIQUE:
                unique_by_column.setdefault(c.column, []).append(c)
            elif c.kind == RELATIONSHIPS:
                parts.append(relationship_check(df, tables(c.parent[0]), c))
        parts.extend(unique_check(df, same) for same in unique_by_column.values())
        frames.append(union_all(parts))
    return frames


def collect_concurrently(frames: Sequence[DataFrame], parallelism: int = 8) -> list:
    """Collect small independent results as concurrent Spark jobs; rows in input order."""
    if not frames:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(frames)))) as pool:
        chunks = list(pool.map(lambda df: df.collect(), frames))
    return [row for chunk in chunks for row in chunk]


def evaluate_checks(
    spark: SparkSession, tables: Callable[[str], DataFrame], checks: Sequence[Check], parallelism: int = 8
) -> DataFrame:
    """Run the checks now and return their results (one row per check).

    Each table's checks form one job and the jobs run concurrently. A table read by
    several jobs (a relationship parent) is kept in memory or on local disk while the
    checks run, so it is computed once; it is released afterwards.
    """
    parents = {c.parent[0] for c in checks if c.parent}
    kept: dict[str, DataFrame] = {}
    for name in sorted({c.table for c in checks} | parents):
        df = tables(name)
        kept[name] = df.persist(StorageLevel.MEMORY_AND_DISK) if name in parents else df
    try:
        rows = collect_concurrently(check_frames(kept.__getitem__, checks), parallelism)
    finally:
        for name in parents:
            kept[name].unpersist()
    return spark.createDataFrame([(*r[:5], r[4] == 0) for r in rows], RESULT_SCHEMA)


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of a column occurring more than once, with their count."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return grouped.where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.col("occurrences").cast("bigint"),
    )


def unexpected_values(df: DataFrame, table: str, column: str, accepted: Sequence) -> DataFrame:
    """Non-NULL values outside the accepted list, with their row count."""
    col = F.col(column)
    grouped = df.where(col.isNotNull() & ~col.isin(list(accepted))).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        col.cast("string").alias("value"),
        F.col("occurrences").cast("bigint"),
    )


def orphan_values(child: DataFrame, parent: DataFrame, table: str, column: str, parent_column: str) -> DataFrame:
    """Child key values with no parent, with the number of child rows holding each."""
    grouped = orphan_rows(child, parent, column, parent_column).groupBy(column).agg(F.count(F.lit(1)).alias("orphan_rows"))
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
        F.col("orphan_rows").cast("bigint"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
