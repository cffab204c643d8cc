"""Queries on the economic census's finest detail: classes by municipality and size band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.codes import sector_of
from statmart.functions.text import trim_spaces
from statmart.operators.lookups import bounded
from statmart.plans.models import Pipeline
from statmart.sources.raw import read_source


def detail_rows(spark: SparkSession, location: str, *indicators: str) -> DataFrame:
    """Rows with trimmed codes and the named indicators; each id once."""
    raw = read_source(spark, location, "ce_detalle_clases").dropDuplicates(["id"])
    codes = {"cve_ent": "entidad", "cve_mun": "municipio", "codigo": "codigo"}
    return raw.select("anio", *(trim_spaces(source).alias(name) for name, source in codes.items()), *indicators)


def with_sector(rows: DataFrame, industries: DataFrame) -> DataFrame:
    """Rows of known classes, with their ``codigo_sector``."""
    classes = industries.where("nivel = 'clase'").select("codigo").distinct()
    return rows.join(bounded(classes), "codigo", "left_semi").withColumn("codigo_sector", sector_of("codigo"))


def ratio(part: Column, whole: Column) -> Column:
    """NULL if either is NULL or ``whole`` isn't positive."""
    return F.when(whole > 0, part / whole)


def state_specialization(spark: SparkSession, location: str, indicador: str = "a111a") -> DataFrame:
    """Each sector's share of a state's economy over its share of the national one (location quotient).

    One row per year, state and sector with any value of ``indicador``. Classes and states that the
    catalogues don't know count nowhere.
    """
    models = Pipeline(spark, location)
    states = models["dim_entidades"].groupBy("cve_ent").agg(F.min("nombre_entidad").alias("nombre_entidad"))
    sectors = models["dim_scian"].where("nivel = 'sector'").groupBy(F.col("codigo").alias("codigo_sector")).agg(F.min("descripcion").alias("descripcion_sector"))
    rows = with_sector(detail_rows(spark, location, indicador), models["dim_scian"]).join(bounded(states), "cve_ent")
    sums = rows.groupBy("anio", "cve_ent", "nombre_entidad", "codigo_sector").agg(F.sum(indicador).alias("valor")).where("valor IS NOT NULL")
    total = lambda *keys: F.sum("valor").over(Window.partitionBy("anio", *keys))
    shares = sums.withColumns(
        {"state_share": ratio(F.col("valor"), total("cve_ent")), "national_share": ratio(total("codigo_sector"), total())}
    )
    return shares.join(bounded(sectors), "codigo_sector", "left").select(
        "anio",
        "cve_ent",
        "nombre_entidad",
        "codigo_sector",
        "descripcion_sector",
        "valor",
        "state_share",
        "national_share",
        ratio(F.col("state_share"), F.col("national_share")).alias("location_quotient"),
    )


def municipal_profile(spark: SparkSession, location: str) -> DataFrame:
    """One row per municipality of the catalogue, from both censuses: people, growth, businesses, staff and value added.

    The population is the newest published total and the one before it; the economy is that of the newest
    year of the detail table. A census that lacks the municipality leaves its columns NULL.
    """
    models = Pipeline(spark, location)
    names = models["dim_municipios"].groupBy("cvegeo").agg(F.min("nombre_entidad").alias("nombre_entidad"), F.min("nombre_municipio").alias("nombre_municipio"))
    totals = models["int_cp__datos_municipio"].where("pobtot IS NOT NULL")
    yearly = totals.groupBy(F.concat("cve_ent", "cve_mun").alias("cvegeo"), "anio").agg(F.max_by("pobtot", "id_fuente").alias("poblacion"))
    people = yearly.groupBy("cvegeo").agg(F.reverse(F.array_sort(F.collect_list(F.struct("anio", "poblacion")))).alias("history"))
    newest, before = F.get("history", F.lit(0)), F.get("history", F.lit(1))
    people = people.select(
        "cvegeo", newest["anio"].alias("anio_poblacion"), newest["poblacion"].alias("poblacion"), before["poblacion"].alias("poblacion_anterior"), (newest["anio"] - before["anio"]).alias("years")
    )
    detail = detail_rows(spark, location, "ue", "h001a", "a111a")
    last_year = read_source(spark, location, "ce_detalle_clases").agg(F.max("anio").alias("anio"))
    sums = {"unidades": "ue", "personal": "h001a", "valor_agregado": "a111a"}
    economy = (
        detail.join(F.broadcast(last_year), "anio")
        .groupBy(F.concat("cve_ent", "cve_mun").alias("cvegeo"))
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
    )
    growth = F.when(F.col("poblacion") > 0, F.pow(ratio(F.col("poblacion"), F.col("poblacion_anterior")), 1 / F.col("years")) - 1)
    return names.join(people, "cvegeo", "left").join(economy, "cvegeo", "left").select(
        *names.columns,
        "anio_poblacion",
        "poblacion",
        "poblacion_anterior",
        growth.alias("crecimiento_anual"),
        *sums,
        ratio(F.col("valor_agregado"), F.col("poblacion")).alias("valor_agregado_por_habitante"),
    )


# Reference SQL (DuckDB), which follows the definitions of the models it needs.
_DETAIL_SQL = """
detail AS (SELECT DISTINCT ON (id) anio, trim(entidad) AS cve_ent, trim(municipio) AS cve_mun, trim(codigo) AS codigo,
                  ue, h001a, a111a FROM ce_detalle_clases)"""
STATE_SPECIALIZATION_SQL = f"""
WITH {_DETAIL_SQL},
classes AS (SELECT DISTINCT trim(codigo) AS codigo FROM ce_catalogos_actividades WHERE lower(trim(clasificador)) = 'clase'),
states AS (SELECT trim(cve_ent) AS cve_ent, min(trim(nombre_entidad)) AS nombre_entidad FROM ce_catalogos_entidades_municipios GROUP BY 1),
sectors AS (SELECT trim(codigo) AS codigo_sector, min(trim(descripcion)) AS descripcion_sector
            FROM ce_catalogos_actividades WHERE lower(trim(clasificador)) = 'sector' GROUP BY 1),
sums AS (
    SELECT anio, cve_ent, CASE WHEN left(codigo, 2) IN ('31', '32', '33') THEN '31-33' WHEN left(codigo, 2) IN ('48', '49') THEN '48-49'
                               ELSE left(codigo, 2) END AS codigo_sector, sum(a111a) AS valor
    FROM detail SEMI JOIN classes USING (codigo) SEMI JOIN states USING (cve_ent) GROUP BY ALL HAVING sum(a111a) IS NOT NULL),
wholes AS (
    SELECT *, sum(valor) OVER (PARTITION BY anio, cve_ent) AS state, sum(valor) OVER (PARTITION BY anio, codigo_sector) AS sector,
           sum(valor) OVER (PARTITION BY anio) AS nation FROM sums),
shares AS (SELECT *, CASE WHEN state > 0 THEN valor / state END AS state_share, CASE WHEN nation > 0 THEN sector / nation END AS national_share FROM wholes)
SELECT anio, cve_ent, nombre_entidad, codigo_sector, descripcion_sector, valor, state_share, national_share,
       CASE WHEN national_share > 0 THEN state_share / national_share END AS location_quotient
FROM shares JOIN states USING (cve_ent) LEFT JOIN sectors USING (codigo_sector)"""
MUNICIPAL_PROFILE_SQL = f"""
WITH {_DETAIL_SQL},
names AS (SELECT trim(cvegeo) AS cvegeo, min(trim(nombre_entidad)) AS nombre_entidad, min(trim(nombre_municipio)) AS nombre_municipio
          FROM ce_catalogos_entidades_municipios GROUP BY 1),
yearly AS (
    SELECT trim(entidad) || trim(mun) AS cvegeo, anio, arg_max(pobtot, id) AS poblacion FROM cp_datos
    WHERE trim(entidad) <> '00' AND NOT (trim(mun) = '000' AND trim(loc) = '0000') AND trim(loc) = '0000' AND trim(ageb) = '0000'
      AND trim(mza) = '000' AND pobtot IS NOT NULL GROUP BY ALL),
people AS (
    SELECT *, lead(poblacion) OVER w AS poblacion_anterior, lead(anio) OVER w AS anio_anterior FROM yearly
    WINDOW w AS (PARTITION BY cvegeo ORDER BY anio DESC) QUALIFY row_number() OVER w = 1),
economy AS (SELECT cve_ent || cve_mun AS cvegeo, sum(ue) AS unidades, sum(h001a) AS personal, sum(a111a) AS valor_agregado
            FROM detail WHERE anio = (SELECT max(anio) FROM detail) GROUP BY 1)
SELECT cvegeo, nombre_entidad, nombre_municipio, anio AS anio_poblacion, poblacion, poblacion_anterior,
       CASE WHEN poblacion > 0 AND poblacion_anterior > 0 THEN (poblacion / poblacion_anterior) ** (1 / (anio - anio_anterior)) - 1 END
           AS crecimiento_anual,
       unidades, personal, valor_agregado, CASE WHEN poblacion > 0 THEN valor_agregado / poblacion END AS valor_agregado_por_habitante
FROM names LEFT JOIN people USING (cvegeo) LEFT JOIN economy USING (cvegeo)"""
