"""Wide-to-long reshaping.

``DataFrame.unpivot`` keeps NULL cells while SQL ``UNPIVOT`` drops them, so every
unpivot here filters NULL values right after the Expand; zeros stay.

Wide tables are unpivoted in column chunks whose results are unioned. Each chunk's plan
reads only its own columns (Parquet column pruning), so every column is still scanned
once, while each stage stays below whole-stage code generation's field limit
(``spark.sql.codegen.maxFields``, 100 by default); a 98- or 222-column stage would
otherwise run row by row in interpreted mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CHUNK_COLUMNS = 64


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name: str,
    value: str,
    value_type: str = "double",
    drop_nulls: bool = True,
    chunk: int = CHUNK_COLUMNS,
) -> DataFrame:
    """One row per id row and listed measure column, NULL cells dropped by default.

    Only the listed measures are read, so a selection of a few measures scans a few
    columns of a wide table (choose the measures before building the plan: Catalyst
    cannot prune columns through an unpivot).
    """
    if not measures:
        raise ValueError("unpivot needs at least one measure column")
    size = max(1, chunk)
    parts = []
    id_exprs = [f"`{c}`" for c in ids]
    for start in range(0, len(measures), size):
        group = list(measures[start : start + size])
        narrow = df.selectExpr(*id_exprs, *[f"CAST(`{m}` AS {value_type}) AS `{m}`" for m in group])
        part = narrow.unpivot([narrow[c] for c in ids], [narrow[m] for m in group], name, value)
        if drop_nulls:
            part = part.where(f"`{value}` IS NOT NULL")
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unpivot_except(
    df: DataFrame, keys: Sequence[str], name: str, value: str, value_type: str = "double", drop_nulls: bool = True
) -> DataFrame:
    """Unpivot every column that is not a key (schema-driven measure list)."""
    measures = [c for c in df.columns if c not in set(keys)]
    return unpivot_columns(df, keys, measures, name, value, value_type, drop_nulls)


def any_not_null(columns: Sequence[str]):
    """True when at least one of the columns holds a value: the row survives an unpivot."""
    return F.expr("coalesce(" + ", ".join(f"`{c}`" for c in columns) + ") IS NOT NULL")


def pass_through(df: DataFrame, columns: Sequence[str]) -> list:
    """Column objects of ``df`` by name (cheaper to build than one function call each)."""
    return [df[c] for c in columns]
