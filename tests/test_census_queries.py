"""Reconciliation, histories, peers, recovered names and seeds on small rows worked out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart.functions.names import comparable_name
from statmart.plans import peers
from statmart.plans.indicator_history import indicator_versions
from statmart.plans.reconciliation import reconcile
from statmart.plans.tutorial import tutorial_indicator_dimension
from statmart.sources.raw import MissingColumnError, UnreadableValueError, read_seed, read_source
from statmart.sources.schemas import INDICADORES_CLAVE


def test_totals_are_compared_with_the_next_finer_level(spark):
    rows = [
        # id, state, municipality, locality, tract, block, level, people, women
        (1, "00", "000", "0000", "0000", "000", "nacional", 100.0, 7.0),
        (2, "01", "000", "0000", "0000", "000", "entidad", 60.0, None),
        (3, "02", "000", "0000", "0000", "000", "entidad", 40.2, None),
        (4, "01", "001", "0000", "0000", "000", "municipio", 50.0, 1.0),
        (5, "01", "002", "0000", "0000", "000", "municipio", None, 2.0),
        (6, "01", "001", "0001", "0000", "000", "localidad", 70.0, 1.0),
        (7, "01", "001", "0001", "001A", "000", "ageb", 10.0, 1.0),
        (8, "01", "001", "0001", "001A", "001", "manzana", 4.0, None),
        (9, "01", "001", "0001", "001A", "002", "manzana", 6.0, None),
        (9, "01", "001", "0001", "001A", "002", "manzana", 6.0, None),  # a copy
        (10, "01", "001", "0001", None, "003", "manzana", 5.0, 5.0),  # in no known tract
    ]
    schema = "id_fuente long, cve_ent string, cve_mun string, cve_loc string, cve_ageb string, cve_mza string, nivel_geografico string, pobtot double, pobfem double"
    staged = spark.createDataFrame(rows, schema).withColumn("anio", F.lit(2020))
    got = {tuple(r)[1:] for r in reconcile(staged, ("pobtot", "pobfem")).collect()}
    assert got == {
        ("nacional", "pobtot", 1, 1, 0, 0, 0, 100.0, 100.2),
        ("entidad", "pobtot", 1, 0, 1, 0, 1, 60.0, 50.0),
        ("municipio", "pobtot", 1, 0, 0, 1, 0, 50.0, 70.0),
        ("localidad", "pobtot", 1, 0, 1, 0, 0, 70.0, 10.0),
        ("ageb", "pobtot", 1, 1, 0, 0, 0, 10.0, 10.0),
        ("municipio", "pobfem", 1, 1, 0, 0, 0, 1.0, 1.0),
        ("localidad", "pobfem", 1, 1, 0, 0, 0, 1.0, 1.0),
    }


def test_an_indicator_that_changes_disappears_and_returns(spark):
    entries = [("ce", year, "other", "x", None) for year in (2000, 2005, 2010, 2015, 2020)]
    entries += [("ce", 2000, "ue", "units", "N"), ("ce", 2005, "ue", "units", "N"), ("ce", 2005, "ue", "zzz", "A"), ("ce", 2010, "ue", "firms", None)]
    entries += [("ce", 2020, "ue", "firms", None), ("ce", 2020, None, "nobody", None), ("cp", 2010, "ue", "people", "N")]
    got = indicator_versions(spark.createDataFrame(entries, "source string, anio int, nombre_columna string, descripcion string, tipo_dato string"))
    assert sorted(map(tuple, got.where("nombre_columna = 'ue'").collect()), key=str) == [
        ("ce", "ue", "firms", None, 2010, 2015, False),
        ("ce", "ue", "firms", None, 2020, None, True),
        ("ce", "ue", "units", "N", 2000, 2010, False),
        ("cp", "ue", "people", "N", 2010, None, True),
    ]
    assert [tuple(r)[2:] for r in got.where("nombre_columna = 'other'").collect()] == [("x", None, 2000, None, True)]


def test_nearest_profiles_equal_a_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    shares = rng.dirichlet(np.full(6, 0.4), 150).round(2)
    shares[70:90] = shares[70]  # ties
    towns = [(f"{i:03}", [(str(s), float(x)) for s, x in enumerate(row / row.sum()) if x]) for i, row in enumerate(shares)]
    profiles = spark.createDataFrame(towns, "cvegeo string, shares array<struct<codigo_sector:string,share:double>>")
    exact = [dict(shares) for _, shares in towns]
    expected = []
    for i, mine in enumerate(exact):
        apart = lambda other: sum(abs(mine.get(s, 0) - other.get(s, 0)) for s in "012345") / 2
        near = sorted((round(apart(other), 6), f"{j:03}") for j, other in enumerate(exact) if j != i)[:7]
        expected += [(f"{i:03}", rank, name, distance) for rank, (distance, name) in enumerate(near, 1)]
    for rows_in_a_block in (4_096, 40):
        monkeypatch.setattr(peers, "BLOCK_ROWS", rows_in_a_block)
        assert sorted(map(tuple, peers.nearest_profiles(profiles, 7).collect())) == expected
    assert peers.nearest_profiles(profiles.limit(1), 3).count() == peers.nearest_profiles(profiles.limit(0), 3).count() == 0


def test_names_differ_only_in_case_marks_and_spaces(spark):
    same = ["México", "MÉXICO", " méxico * ", "** México\t", "mexico"]
    other = ["Mexicos", "Mé xico", "Méxic0", "México.", "", None]
    names = [r[0] for r in spark.createDataFrame([(n,) for n in same + other], "n string").select(comparable_name(F.col("n"))).collect()]
    assert names == ["mexico"] * 5 + ["mexicos", "me xico", "mexic0", "mexico.", "", None]
    spaced = spark.createDataFrame([("Nuevo\r\n León",), ("ÑUÑOA",)], "n string").select(comparable_name(F.col("n"))).collect()
    assert [r[0] for r in spaced] == ["nuevo leon", "nunoa"]


def seed(scratch, text):
    with open(f"{scratch}/seed.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return f"{scratch}/seed.csv"


def test_seed_text_is_kept_exactly(spark, scratch, sf001):
    path = seed(scratch, 'es_clave,nombre_columna,note\nTRUE,"a ""b"", c\nd",x\nfalse, 007 ,\nTrue,"",y\nfalse,,\nTrue,h001a,\n')
    loaded = read_seed(spark, path, INDICADORES_CLAVE)
    assert [tuple(r) for r in loaded.collect()] == [('a "b", c\nd', True), (" 007 ", False), ("", True), ("", False), ("h001a", True)]
    keys = tutorial_indicator_dimension(spark, sf001, loaded).where("es_indicador_clave").collect()
    assert [r.nombre_columna for r in keys] == ["h001a"]


@pytest.mark.parametrize("text, error, column", [("nombre_columna\nue\n", MissingColumnError, "es_clave"), ("nombre_columna,es_clave\nue,true\nx,yes\n", UnreadableValueError, "es_clave")])
def test_a_damaged_seed_is_refused_by_column(spark, scratch, text, error, column):
    with pytest.raises(error, match=column):
        read_seed(spark, seed(scratch, text), INDICADORES_CLAVE)


def test_one_file_without_a_required_column_fails_the_load(spark, scratch):
    rows = spark.createDataFrame([("1", "Micro")], "id_estrato string, descripcion string")
    path = f"{scratch}/ce_catalogos_estratos.parquet"
    rows.write.parquet(path)
    assert read_source(spark, scratch, "ce_catalogos_estratos").count() == 1
    for _ in range(3):
        rows.write.mode("append").parquet(path)
    rows.drop("descripcion").write.mode("append").parquet(path)
    with pytest.raises(MissingColumnError, match="descripcion"):
        read_source(spark, scratch, "ce_catalogos_estratos")
