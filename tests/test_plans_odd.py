"""Plan shape (no Python UDFs, broadcast lookups, pruned scans) and the odd-data copy."""

import os

import pytest
from statmart.plans import  checks
from statmart.plans import economic_dashboard as ce
from statmart.plans.models import Pipeline

from oracle import connect


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_one_indicator_chart_reads_one_measure_column(spark, sf001):
    plan = _plan(ce.census_total(spark, sf001))
    scans = [line for line in plan.splitlines() if "ce_datos.parquet" in line]
    assert scans
    for line in scans:
        assert "ue:double" in line and "h001a" not in line


def test_odd_data_quality_suite_reports_each_check(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-data copy next to the scale folders")
    rows = checks.quality_suite(spark, odd).collect()
    assert len(rows) == 82
    assert all(r.failures >= 0 and r.passed == (r.failures == 0) for r in rows)
    p = Pipeline(spark, odd)
    nn = {(r.table_name, r.column_name): r.failures for r in rows if r.check_name == "not_null"}
    assert nn[("fct_dof_asignaciones_mensuales", "tipo_ramo")] == p["fct_dof_asignaciones_mensuales"].where("tipo_ramo IS NULL").count()
