"""Surrogate keys and unpivots."""

import hashlib

import pytest
from pyspark.sql import functions as F

from statmart.domain import SURROGATE_KEY_NULL
from statmart.functions.keys import surrogate_key
from statmart.operators.reshape import unpivot_columns


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([(2024, None, "14"), (2024, "", "14")], "a int, b string, c string")
    keys = [r.k for r in df.select(surrogate_key(df, ["a", "b", "c"]).alias("k")).collect()]
    expected = [
        hashlib.md5(f"2024-{SURROGATE_KEY_NULL}-14".encode()).hexdigest(),
        hashlib.md5("2024--14".encode()).hexdigest(),
    ]
    assert keys == expected
    assert keys[0] != keys[1]


def test_surrogate_key_rejects_floating_point(spark):
    df = spark.createDataFrame([(1.5,)], "x double")
    with pytest.raises(TypeError):
        surrogate_key(df, ["x"])


def test_unpivot_drops_nulls_keeps_zeros(spark):
    df = spark.createDataFrame([(1, 0.0, None, 5.0)], "id int, enero double, febrero double, marzo double")
    out = unpivot_columns(df, ["id"], ["enero", "febrero", "marzo"], "mes", "monto").orderBy("mes").collect()
    assert [(r.mes, r.monto) for r in out] == [("enero", 0.0), ("marzo", 5.0)]


@pytest.mark.parametrize("chunk", [1, 2, 3, 64])
def test_chunked_unpivot_equals_cells(spark, chunk):
    rows = [(i, *(float(i * j) if (i + j) % 3 else None for j in range(7))) for i in range(20)]
    cols = [f"m{j}" for j in range(7)]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in cols))
    out = unpivot_columns(df, ["id"], cols, "name", "value", chunk=chunk)
    cells = [(r[0], cols[j], r[j + 1]) for r in rows for j in range(7) if r[j + 1] is not None]
    assert sorted((r.id, r.name, r.value) for r in out.collect()) == sorted(cells)
    total = out.agg(F.sum("value")).first()[0]
    assert total == pytest.approx(sum(c[2] for c in cells))


@pytest.mark.parametrize("number", [1, 2, 4, 5])
def test_page_equals_slice_of_full_order(spark, number):
    from statmart.operators.ordering import page

    # NULL metrics and tied metrics; the key column makes the order total.
    rows = [(i, None if i % 7 == 0 else float(i % 5)) for i in range(37)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(4)
    order = [("v", True), ("k", False)]
    full = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    expected = [(pos, *r) for pos, r in enumerate(full, start=1)][10 * (number - 1) : 10 * number]
    got = [(r.row_number, r.k, r.v) for r in page(df, order, number, size=10).orderBy("row_number").collect()]
    assert got == expected
