"""The 82 declared quality checks of the star schema and the reports built on them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.domain import CE_GEO_LEVELS, CP_GEO_LEVELS, MONTHS, SCIAN_LEVELS
from statmart.operators.quality import (
    ACCEPTED,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    Check,
    duplicate_values,
    evaluate_checks,
    orphan_values,
    unexpected_values,
    union_all,
)
from statmart.plans.models import MODELS_SQL, Pipeline
from statmart.session import shared_dir


def _nn(table: str, *cols: str, severity: str = "error") -> list[Check]:
    return [Check(table, NOT_NULL, c, severity) for c in cols]


def _rel(table: str, col: str, parent: str, parent_col: str) -> Check:
    return Check(table, RELATIONSHIPS, col, parent=(parent, parent_col))


def _acc(table: str, col: str, values: Iterable[str]) -> Check:
    return Check(table, ACCEPTED, col, values=tuple(values))


DECLARED_CHECKS: tuple[Check, ...] = tuple(
    [
        # staging
        *_nn("stg_ce__datos", "anio"),
        _acc("stg_ce__datos", "nivel_geografico", CE_GEO_LEVELS),
        *_nn("stg_ce__actividades", "codigo"),
        Check("stg_ce__actividades", UNIQUE, "codigo"),
        *_nn("stg_ce__entidades_municipios", "cvegeo"),
        Check("stg_ce__entidades_municipios", UNIQUE, "cvegeo"),
        *_nn("stg_ce__estratos", "id_estrato"),
        Check("stg_ce__estratos", UNIQUE, "id_estrato"),
        *_nn("stg_ce__diccionarios", "nombre_columna"),
        *_nn("stg_cp__datos", "anio"),
        _acc("stg_cp__datos", "nivel_geografico", CP_GEO_LEVELS),
        *_nn("stg_cp__diccionarios", "nombre_columna"),
        *_nn("stg_dof__asignaciones", "anio"),
        # intermediate
        *_nn("int_ce__datos", "censo_economico_sk", "nivel_geografico", "nivel_scian", "codigo_sector", "anio", "codigo_actividad"),
        Check("int_ce__datos", UNIQUE, "censo_economico_sk"),
        _acc("int_ce__datos", "nivel_geografico", CE_GEO_LEVELS),
        _acc("int_ce__datos", "nivel_scian", SCIAN_LEVELS),
        *_nn("int_cp__datos_municipio", "censo_poblacion_mun_sk"),
        Check("int_cp__datos_municipio", UNIQUE, "censo_poblacion_mun_sk"),
        *_nn("int_cp__datos_entidad", "censo_poblacion_ent_sk"),
        Check("int_cp__datos_entidad", UNIQUE, "censo_poblacion_ent_sk"),
        *_nn("int_dof__asignaciones", "asignacion_sk"),
        # marts
        *_nn("dim_entidades", "cve_ent", "nombre_entidad"),
        Check("dim_entidades", UNIQUE, "cve_ent"),
        *_nn("dim_municipios", "cvegeo", "cve_ent"),
        Check("dim_municipios", UNIQUE, "cvegeo"),
        _rel("dim_municipios", "cve_ent", "dim_entidades", "cve_ent"),
        *_nn("dim_scian", "codigo", "descripcion", "nivel", "codigo_sector"),
        Check("dim_scian", UNIQUE, "codigo"),
        _acc("dim_scian", "nivel", SCIAN_LEVELS),
        *_nn("dim_estratos", "id_estrato"),
        Check("dim_estratos", UNIQUE, "id_estrato"),
        *_nn("dim_ce_indicadores", "nombre_columna"),
        Check("dim_ce_indicadores", UNIQUE, "nombre_columna"),
        *_nn("dim_cp_indicadores", "nombre_columna"),
        Check("dim_cp_indicadores", UNIQUE, "nombre_columna"),
        *_nn("fct_censo_economico", "censo_economico_sk", "anio", "nivel_geografico", "nivel_scian", "codigo_sector", "codigo_actividad"),
        Check("fct_censo_economico", UNIQUE, "censo_economico_sk"),
        _acc("fct_censo_economico", "nivel_geografico", CE_GEO_LEVELS),
        _acc("fct_censo_economico", "nivel_scian", SCIAN_LEVELS),
        *_nn("fct_censo_poblacion_municipio", "indicador", "cve_ent", "nombre_entidad", "cve_mun", "anio"),
        *_nn("fct_censo_poblacion_municipio", "valor", severity=WARN),
        _rel("fct_censo_poblacion_municipio", "indicador", "dim_cp_indicadores", "nombre_columna"),
        _rel("fct_censo_poblacion_municipio", "cve_ent", "dim_entidades", "cve_ent"),
        *_nn("fct_censo_poblacion_entidad", "indicador", "cve_ent", "nombre_entidad", "anio"),
        *_nn("fct_censo_poblacion_entidad", "valor", severity=WARN),
        _rel("fct_censo_poblacion_entidad", "indicador", "dim_cp_indicadores", "nombre_columna"),
        _rel("fct_censo_poblacion_entidad", "cve_ent", "dim_entidades", "cve_ent"),
        *_nn("fct_asignaciones_federales", "asignacion_sk", "cve_ent"),
        _rel("fct_asignaciones_federales", "cve_ent", "dim_entidades", "cve_ent"),
        *_nn("fct_dof_asignaciones_mensuales", "mes_nombre", "mes_numero", "cve_ent", "nombre_entidad"),
        *_nn("fct_dof_asignaciones_mensuales", "tipo_ramo", severity=WARN),
        *_nn("fct_dof_asignaciones_mensuales", "anio"),
        *_nn("fct_dof_asignaciones_mensuales", "monto", severity=WARN),
        _acc("fct_dof_asignaciones_mensuales", "mes_nombre", MONTHS),
        _rel("fct_dof_asignaciones_mensuales", "cve_ent", "dim_entidades", "cve_ent"),
    ]
)


def checks_for(table: str) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.table == table]


def keep_population_totals(p: Pipeline) -> None:
    """Let the models after the staged population census read the published totals only, stored once.

    States and municipalities are a small slice of by far the largest table, and many models read it.
    """
    shared_dir(p.spark)  # registers a checkpoint folder where the session has none
    totals = p["stg_cp__datos"].where(F.col("nivel_geografico").isin("entidad", "municipio"))
    p.use("stg_cp__datos", totals.checkpoint())


def quality_suite(spark: SparkSession, location: str, pipeline: Pipeline | None = None) -> DataFrame:
    """Run all 82 checks over the models built from the raw sources at ``location``.

    The checks run when this is called; the result holds one row per check. The population census is
    read twice: for the checks of its staged rows, and for the totals that all other checks use.
    """
    p = pipeline or Pipeline(spark, location)
    staged = evaluate_checks(spark, p.__getitem__, checks_for("stg_cp__datos"))
    keep_population_totals(p)
    return staged.union(evaluate_checks(spark, p.__getitem__, [c for c in DECLARED_CHECKS if c.table != "stg_cp__datos"]))


def duplicate_keys_report(spark: SparkSession, location: str) -> DataFrame:
    """Values that break each declared uniqueness check, with how often they occur."""
    p = Pipeline(spark, location)
    keep_population_totals(p)
    return union_all([duplicate_values(p[c.table], c.table, c.column) for c in DECLARED_CHECKS if c.kind == UNIQUE])


def unexpected_values_report(spark: SparkSession, location: str) -> DataFrame:
    """Values outside each declared accepted-values list, with their row counts."""
    p = Pipeline(spark, location)
    return union_all([unexpected_values(p[c.table], c.table, c.column, c.values) for c in DECLARED_CHECKS if c.kind == ACCEPTED])


def orphan_keys_report(spark: SparkSession, location: str) -> DataFrame:
    """Child key values with no parent for each declared relationship."""
    p = Pipeline(spark, location)
    keep_population_totals(p)
    return union_all(
        [orphan_values(p[c.table], p[c.parent[0]], c.table, c.column, c.parent[1]) for c in DECLARED_CHECKS if c.kind == RELATIONSHIPS]
    )


def _sql_in(values) -> str:
    return ", ".join("'" + str(v) + "'" for v in values)


# Reference SQL (DuckDB) of the reports, for the tests.
DUPLICATE_KEYS_REPORT_SQL = MODELS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {c.table} WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1"
    for c in DECLARED_CHECKS
    if c.kind == UNIQUE
)
UNEXPECTED_VALUES_REPORT_SQL = MODELS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {c.table} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({_sql_in(c.values)}) GROUP BY {c.column}"
    for c in DECLARED_CHECKS
    if c.kind == ACCEPTED
)
ORPHAN_KEYS_REPORT_SQL = MODELS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, count(*) AS orphan_rows "
    f"FROM {c.table} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
    f"(SELECT {c.parent[1]} FROM {c.parent[0]} WHERE {c.parent[1]} IS NOT NULL) GROUP BY {c.column}"
    for c in DECLARED_CHECKS
    if c.kind == RELATIONSHIPS
)
