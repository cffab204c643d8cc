"""Every version of each indicator's description, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.plans.layouts import LAYOUTS
from statmart.plans.models import MODELS_SQL, Pipeline
from statmart.sources.store import TableStore, warehouse_root

HISTORY_TABLE = "indicator_history"
DICTIONARIES = (("ce", "stg_ce__diccionarios"), ("cp", "stg_cp__diccionarios"))


def indicator_versions(entries: DataFrame) -> DataFrame:
    """Versions from dictionary entries (``source``, ``anio``, ``nombre_columna``, ``descripcion``, ``tipo_dato``).

    Each year of a source is an edition. A version is an unbroken run of editions in which an indicator
    keeps its description and type; it ends with the next edition that changes the indicator or leaves it
    out. Of several entries in an edition the smallest description counts, then the smallest type, NULL last.
    """
    in_time = Window.partitionBy("source").orderBy("anio")
    years = entries.select("source", "anio").distinct()
    editions = years.select("source", "anio", F.row_number().over(in_time).alias("edition"), F.lead("anio").over(in_time).alias("next_year"))
    best = F.min(F.struct("descripcion", F.col("tipo_dato").isNull().alias("untyped"), "tipo_dato")).alias("entry")
    named = entries.where("nombre_columna IS NOT NULL").groupBy("source", "nombre_columna", "anio").agg(best)
    placed = named.join(editions, ["source", "anio"])
    history = Window.partitionBy("source", "nombre_columna").orderBy("edition")
    goes_on = (F.lag("edition").over(history) == F.col("edition") - 1) & F.lag("entry").over(history).eqNullSafe(F.col("entry"))
    versions = placed.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(history))
    periods = versions.groupBy("source", "nombre_columna", "version").agg(
        F.first("entry").alias("entry"), F.min("anio").alias("valid_from"), F.max_by("next_year", "edition").alias("valid_to")
    )
    return periods.select(
        "source", "nombre_columna", "entry.descripcion", "entry.tipo_dato", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def stored_history(spark: SparkSession, location: str) -> DataFrame:
    """Store the history of both censuses' indicators as ``mart.indicator_history``, and return it."""
    models = Pipeline(spark, location)
    columns = ("anio", "nombre_columna", "descripcion", "tipo_dato")
    ce, cp = (models[name].select(F.lit(source).alias("source"), *columns) for source, name in DICTIONARIES)
    store = TableStore(spark, warehouse_root(spark, location))
    store.write(indicator_versions(ce.union(cp)), HISTORY_TABLE, "history", "mart", LAYOUTS[HISTORY_TABLE])
    store.publish([HISTORY_TABLE])
    return store.read(HISTORY_TABLE)


# Reference SQL (DuckDB): an entry goes on where the edition right before has an equal one.
INDICATOR_HISTORY_SQL = (
    MODELS_SQL
    + """, entries AS (SELECT 'ce' AS source, * FROM stg_ce__diccionarios UNION ALL SELECT 'cp', * FROM stg_cp__diccionarios),
editions AS (SELECT source, anio, lag(anio) OVER w AS previous, lead(anio) OVER w AS next
             FROM (SELECT DISTINCT source, anio FROM entries) WINDOW w AS (PARTITION BY source ORDER BY anio)),
chosen AS (SELECT source, anio, nombre_columna, descripcion, tipo_dato FROM entries WHERE nombre_columna IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY source, anio, nombre_columna ORDER BY descripcion, tipo_dato NULLS LAST) = 1),
runs AS (
    SELECT c.*, e.next, sum(CASE WHEN p.anio IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY c.source, c.nombre_columna ORDER BY c.anio) AS run
    FROM chosen c JOIN editions e USING (source, anio)
    LEFT JOIN chosen p ON p.source = c.source AND p.nombre_columna = c.nombre_columna AND p.anio = e.previous
         AND p.descripcion = c.descripcion AND p.tipo_dato IS NOT DISTINCT FROM c.tipo_dato)
SELECT source, nombre_columna, any_value(descripcion) AS descripcion, any_value(tipo_dato) AS tipo_dato, min(anio) AS valid_from,
       arg_max_null(next, anio) AS valid_to, arg_max_null(next, anio) IS NULL AS is_current
FROM runs GROUP BY source, nombre_columna, run"""
)
