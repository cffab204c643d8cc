"""Allocation consistency reports on a few hand-made rows with known answers.

The rows below are made up for the test: two states, one fund published twice (with an
exact copy of the correction), a fund without annex or name, a total row, and records
whose annual amount or months are missing.
"""

import os

import pytest

from statmart.domain import MONTHS
from statmart.plans import allocation_quality
from statmart.sources.schemas import CE_CATALOGOS_ENTIDADES_MUNICIPIOS, DOF_ASIGNACIONES


def _row(id_, entidad, anual, months, ramo=33, anexo=1, fondo="F1", es_total=False, fecha="2024-01-15"):
    cells = list(months) + [None] * (12 - len(months))
    return (id_, 2024, ramo, anexo, fondo, entidad, es_total, False, anual, *cells, None, fecha)


ROWS = [
    _row(1, "Jalisco", 120.0, [10.0] * 12),  # agrees with its months
    _row(2, "* JALISCO", 130.0, [10.0] * 6, fecha="2024-06-30"),  # correction: months 60, annual 130
    _row(2, "* JALISCO", 130.0, [10.0] * 6, fecha="2024-06-30"),  # exact copy of the correction
    _row(3, "TOTAL", 999.0, [], es_total=True),  # a total row is not a record
    _row(4, "Colima", None, [5.0]),  # months without an annual amount
    _row(5, "  colima ", 0.0, []),  # annual amount without months; republishes id 4
    _row(6, "*Jalisco", 10.0, [10.004], anexo=None, fondo=None),  # within half a cent
    _row(7, "jalisco", 11.0, [11.0], anexo=None, fondo=None),  # republished, NULL annex and fund
]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("allocations"))
    spark.createDataFrame(ROWS, DOF_ASIGNACIONES).write.parquet(os.path.join(root, "dof_asignaciones.parquet"))
    geo = [("06001", "06", "Colima", "001", "Armería"), ("14001", "14", "Jalisco", "001", "Acatic")]
    spark.createDataFrame(geo, CE_CATALOGOS_ENTIDADES_MUNICIPIOS).write.parquet(
        os.path.join(root, "ce_catalogos_entidades_municipios.parquet")
    )
    return root


def test_month_columns_are_the_calendar():
    assert len(MONTHS) == 12 and MONTHS[0] == "enero" and MONTHS[-1] == "diciembre"


def test_gaps_list_each_disagreeing_record_once(spark, location):
    rows = allocation_quality.annual_month_gaps(spark, location).collect()
    got = [(r.id_fuente, r.cve_ent, r.nombre_entidad, r.anual, r.suma_meses, r.meses_con_monto, r.diferencia, r.copias) for r in rows]
    assert got == [
        (4, "06", "Colima", None, 5.0, 1, None, 1),
        (5, "06", "Colima", 0.0, None, 0, None, 1),
        (2, "14", "Jalisco", 130.0, 60.0, 6, 70.0, 2),
    ]


def test_republished_combinations(spark, location):
    rows = allocation_quality.republished_allocations(spark, location).collect()
    got = [
        (r.cve_ent, r.anexo, r.fondo, r.registros, r.copias_exactas, r.primer_id, r.primer_anual, r.ultimo_id,
         r.ultima_fecha, r.ultimo_anual, r.anual_sumado)
        for r in rows
    ]
    assert got == [
        ("06", 1, "F1", 2, 0, 4, None, 5, "2024-01-15", 0.0, 0.0),
        ("14", 1, "F1", 2, 1, 1, 120.0, 2, "2024-06-30", 130.0, 250.0),
        ("14", None, None, 2, 0, 6, 10.0, 7, "2024-01-15", 11.0, 21.0),
    ]
