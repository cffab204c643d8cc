"""Allocation records that are dropped only because of how their state is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.names import comparable_name
from statmart.operators.lookups import bounded
from statmart.plans.models import MODELS_SQL, Pipeline
from statmart.plans.staging import state_alias_table


def recovered_allocations(spark: SparkSession, location: str) -> DataFrame:
    """Valid records without a state code whose state text is an official or known name after all.

    Case, accents, asterisks and the width of spaces don't count; apart from them the names must be
    equal, and all equal names must stand for one state. Each record is returned once.
    """
    models = Pipeline(spark, location)
    official = models["dim_entidades"]
    names = official.select("cve_ent", F.col("nombre_entidad").alias("name"))
    names = names.union(state_alias_table(spark).select("cve_ent", "nombre_normalizado"))
    codes = names.groupBy(comparable_name(F.col("name")).alias("name")).agg(F.min("cve_ent").alias("cve_ent"), F.max("cve_ent").alias("other"))
    labels = official.groupBy("cve_ent").agg(F.min("nombre_entidad").alias("nombre_entidad"))
    known = codes.where("cve_ent = other").select("name", "cve_ent").join(labels, "cve_ent", "left")
    lost = models["stg_dof__asignaciones"].where("cve_ent IS NULL AND NOT es_total AND NOT es_consolidado").drop("cve_ent")
    found = lost.withColumn("name", comparable_name(F.col("entidad_original"))).join(bounded(known), "name")
    return found.dropDuplicates(["id_fuente"]).select(
        "id_fuente", "anio", "ramo", "anexo", "fondo", "entidad_original", "cve_ent", "nombre_entidad", "anual"
    )


_COMPARABLE = "trim(regexp_replace(strip_accents(lower(replace({}, '*', ''))), '[\\s\\p{{Z}}]+', ' ', 'g'))"
# Reference SQL (DuckDB).
RECOVERED_ALLOCATIONS_SQL = (
    MODELS_SQL
    + f""", names AS (
    SELECT {_COMPARABLE.format("nombre")} AS nombre, min(cve_ent) AS cve_ent
    FROM (SELECT nombre_entidad AS nombre, cve_ent FROM dim_entidades UNION ALL SELECT nombre_normalizado, cve_ent FROM state_aliases)
    GROUP BY 1 HAVING count(DISTINCT cve_ent) = 1)
SELECT DISTINCT ON (id_fuente) id_fuente, anio, ramo, anexo, fondo, entidad_original, n.cve_ent, e.nombre_entidad, anual
FROM stg_dof__asignaciones s JOIN names n ON n.nombre = {_COMPARABLE.format("entidad_original")}
LEFT JOIN (SELECT cve_ent, min(nombre_entidad) AS nombre_entidad FROM dim_entidades GROUP BY 1) e ON e.cve_ent = n.cve_ent
WHERE s.cve_ent IS NULL AND NOT es_total AND NOT es_consolidado"""
)
