"""Profiles and source loading against brute-force counts over the raw files."""

import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from statmart.plans import profiling
from statmart.sources.raw import MissingColumnError, load_report, read_source
from statmart.sources.schemas import RAW_SCHEMAS

# Unicode space separators, taken from the character database
SPACES = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Zs")


def _arrow(location, name):
    return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()


def test_load_report_counts_rows_and_columns(spark, sf001):
    got = {r.table_name: (r.row_count, r.column_count) for r in load_report(spark, sf001).collect()}
    expected_cols = {"ce_datos": 110, "cp_datos": 233, "dof_asignaciones": 23}
    for name in RAW_SCHEMAS:
        rows = _arrow(sf001, name)
        assert got[name][0] == len(rows)
        if name in expected_cols:
            assert got[name][1] == expected_cols[name]


def test_codes_stay_text_with_blanks(spark, sf001):
    df = read_source(spark, sf001, "ce_datos")
    assert dict(df.dtypes)["entidad"] == "string"
    assert df.where("entidad = ''").count() == sum(1 for r in _arrow(sf001, "ce_datos") if r["entidad"] == "")


def test_missing_required_column_is_named(spark, scratch, sf001):
    df = read_source(spark, sf001, "ce_catalogos_estratos").drop("descripcion")
    df.write.parquet(os.path.join(scratch, "ce_catalogos_estratos.parquet"))
    with pytest.raises(MissingColumnError, match="descripcion"):
        read_source(spark, scratch, "ce_catalogos_estratos")


def test_null_counts_match_brute_force(spark, sf001):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in profiling.profile_null_counts(spark, sf001).collect()}
    for name in ("dof_asignaciones", "ce_catalogos_actividades", "cp_diccionarios_datos"):
        rows = _arrow(sf001, name)
        for col in rows[0]:
            assert got[(name, col)] == (len(rows), sum(1 for r in rows if r[col] is None))
    assert len([k for k in got if k[0] == "cp_datos"]) == 233


def test_padded_values_match_brute_force(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in profiling.profile_padded_values(spark, sf001).collect()}
    for name in ("dof_asignaciones", "ce_catalogos_entidades_municipios"):
        rows = _arrow(sf001, name)
        for col, value in rows[0].items():
            if not isinstance(value, str) and (name, col) not in got:
                continue
            vals = [r[col] for r in rows if r[col] is not None]
            padded = [v for v in vals if v != v.strip(SPACES)]
            r = got[(name, col)]
            assert r.padded_count == len(padded)
            assert r.max_padded_length == (max(len(v) for v in padded) if padded else None)
            assert r.blank_count == sum(1 for v in vals if v.strip(SPACES) == "")
