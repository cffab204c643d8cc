"""DuckDB over the raw Parquet tables, and a tolerant multiset comparison of results."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = (
    "ce_datos",
    "cp_datos",
    "dof_asignaciones",
    "ce_catalogos_actividades",
    "ce_catalogos_entidades_municipios",
    "ce_catalogos_estratos",
    "ce_diccionarios_datos",
    "cp_diccionarios_datos",
    "indicadores_clave",
    "ce_detalle_clases",
)


def connect(location: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel_tol=1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for p, q in zip(x, y):
            if isinstance(p, float) or isinstance(q, float):
                assert p is not None and q is not None and math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert p == q, (x, y)
