"""Deterministic surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.domain import SURROGATE_KEY_NULL

_FLOATING = (T.FloatType, T.DoubleType)


def surrogate_key(df: DataFrame, columns: Sequence[str], null_token: str = SURROGATE_KEY_NULL) -> Column:
    """MD5 hex of the columns cast to text, NULL written as ``null_token``, joined with '-'.

    Column order matters. Floating-point inputs are rejected because their text form
    differs between engines, which would make keys unstable.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in columns:
        dtype = fields.get(name)
        if dtype is None:
            raise ValueError(f"surrogate key column {name!r} is not in the table")
        if isinstance(dtype, _FLOATING):
            raise TypeError(f"surrogate key column {name!r} is floating point; use an integer or text key")
        parts.append(F.coalesce(F.col(name).cast("string"), F.lit(null_token)))
    return F.md5(F.concat_ws("-", *parts))
