"""Text cleaning: Unicode trim, whitespace collapse, first-match accent folding, descriptions."""

import pytest
from pyspark.sql import functions as F

from statmart.functions.text import (
    blank_to_null,
    contains_ignore_case,
    normalize_text,
    replace_first,
    short_name,
    trim_spaces,
    unit_in_parentheses,
)

NBSP = " "


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  Ciudad de México", "ciudad de mexico"),
        ("DISTRITO   FEDERAL", "distrito federal"),
        ("* Nuevo León ", "nuevo leon"),
        (" * Puebla", "puebla"),
        ("Jalisco *", "jalisco *"),
        ("Cañón Ñandú ó", "canion ñandu ó"),
        (NBSP + "Jalisco", "jalisco"),
        ("\tJalisco", " jalisco"),
        ("**  Oaxaca", "oaxaca"),
        ("Michoacán　", "michoacan"),
        (None, None),
        ("", ""),
    ],
)
def test_normalize_text(spark, raw, expected):
    assert one(spark, normalize_text, raw) == expected


def test_normalize_text_replace_all(spark):
    assert one(spark, lambda c: normalize_text(c, replace_all=True), "Cañón Ñandú") == "canion niandu"


def test_trim_strips_unicode_spaces_not_tabs(spark):
    assert one(spark, trim_spaces, NBSP + " x  ") == "x"
    assert one(spark, trim_spaces, "\tx\t") == "\tx\t"


def test_blank_to_null(spark):
    assert one(spark, blank_to_null, "   ") is None
    assert one(spark, blank_to_null, " 14 ") == "14"


def test_replace_first_only_first(spark):
    assert one(spark, lambda c: replace_first(c, "a", "$1"), "banana") == "b$1nana"
    assert one(spark, lambda c: replace_first(c, "á", "a"), "x\ná á") == "x\na á"


@pytest.mark.parametrize(
    "text, short, unit",
    [
        ("Ventas (miles de pesos): nota", "Ventas", "miles de pesos"),
        ("Total: anual", "Total", None),
        ("(x) y", "", "x"),
        ("Personal ocupado", "Personal ocupado", None),
        ("Horas () trabajadas (horas)", "Horas", "horas"),
        ("Gastos (  ) x", "Gastos", None),
        (None, None, None),
    ],
)
def test_split_description(spark, text, short, unit):
    assert one(spark, short_name, text) == short
    assert one(spark, unit_in_parentheses, text) == unit


def test_contains_ignore_case(spark):
    df = spark.createDataFrame([("Comercio al por mayor",), ("COMERCIO",), ("Industria",), (None,)], "v string")
    kept = [r.v for r in df.where(contains_ignore_case("v", "comercio")).collect()]
    assert sorted(kept) == ["COMERCIO", "Comercio al por mayor"]
