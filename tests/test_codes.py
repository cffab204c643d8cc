"""Geographic levels, industry hierarchy and labels."""

import pytest
from pyspark.sql import functions as F

from statmart.functions.codes import (
    ancestor_code,
    branch_label,
    level_from_blanks,
    level_from_zero_codes,
    level_label,
    levels_for_labels,
    month_number,
    parent_code,
    sector_of,
)
from statmart.domain import TUTORIAL_COMPOSITE_SECTORS


@pytest.mark.parametrize(
    "ent, mun, level",
    [("  ", "", "nacional"), (" 14", "", "entidad"), ("14", "039 ", "municipio"), ("", "039", None), (None, "", None), ("14", None, None)],
)
def test_level_from_blanks(spark, ent, mun, level):
    df = spark.createDataFrame([(ent, mun)], "e string, m string")
    assert df.select(level_from_blanks("e", "m").alias("l")).first()["l"] == level


@pytest.mark.parametrize(
    "codes, level",
    [
        (("00", "000", "0000", "0000", "000"), "nacional"),
        (("14", "000", "0000", "0000", "000"), "entidad"),
        (("14", "039", "0000", "0000", "000"), "municipio"),
        (("14", "039", "0001", "0000", "000"), "localidad"),
        (("14", "039", "0001", "012A", "000"), "ageb"),
        (("14", "039", "0001", "012A", "005"), "manzana"),
        ((None, None, None, None, None), "manzana"),
        (("14 ", " 039", "0001", None, "000"), "ageb"),
    ],
)
def test_level_from_zero_codes(spark, codes, level):
    df = spark.createDataFrame([codes], "a string, b string, c string, d string, e string")
    assert df.select(level_from_zero_codes("a", "b", "c", "d", "e").alias("l")).first()["l"] == level


def test_sector_and_parent(spark):
    rows = [("31-33", "sector"), ("492", "subsector"), ("4611", "rama"), ("311110", "clase"), ("46111", "subrama"), ("7", "rama"), ("99", "otro")]
    df = spark.createDataFrame(rows, "code string, level string")
    out = df.select(
        sector_of("code").alias("s"),
        parent_code("code", "level").alias("p"),
        sector_of("code", TUTORIAL_COMPOSITE_SECTORS).alias("ts"),
    ).collect()
    assert [r.s for r in out] == ["31-33", "48-49", "46", "31-33", "46", "7", "99"]
    assert [r.p for r in out] == [None, "48-49", "461", "31111", "4611", "7", None]
    assert [r.ts for r in out] == ["31-33", "49", "46", "31-33", "46", "7", "99"]


def test_ancestor_codes(spark):
    df = spark.createDataFrame([("3111", "rama")], "code string, level string")
    r = df.select(
        ancestor_code("code", "level", 3, ("subsector", "rama", "subrama", "clase")).alias("sub"),
        ancestor_code("code", "level", 4, ("rama", "subrama", "clase")).alias("rama"),
        ancestor_code("code", "level", 5, ("subrama", "clase")).alias("subrama"),
    ).first()
    assert (r.sub, r.rama, r.subrama) == ("311", "3111", None)


def test_branch_labels(spark):
    df = spark.createDataFrame([(28,), (33,), (23,), (12,), (None,)], "r int")
    assert [r.t for r in df.select(branch_label("r").alias("t")).collect()] == [
        "Participaciones",
        "Aportaciones",
        "Provisiones salariales y económicas",
        "Otro (ramo 12)",
        None,
    ]


def test_month_number_and_level_label(spark):
    df = spark.createDataFrame([("enero",), ("diciembre",), ("Enero",), (None,)], "m string")
    assert [r.n for r in df.select(month_number("m").alias("n")).collect()] == [1, 12, None, None]
    df2 = spark.createDataFrame([("sector",), ("clase",), ("x",)], "l string")
    assert [r.t for r in df2.select(level_label("l").alias("t")).collect()] == ["1. Sector", "5. Clase", None]
    assert levels_for_labels(["1. Sector", "nope", "3. Rama"]) == ["sector", "rama"]
