"""Published population totals against the sums of their parts, at every geographic level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.domain import CP_GEO_LEVELS, CP_INDICATORS, CP_RATIO_INDICATORS
from statmart.plans.staging import stage_population_census
from statmart.sources.raw import read_source

ADDITIVE_INDICATORS = tuple(c for c in CP_INDICATORS if c not in CP_RATIO_INDICATORS)
CODES = ("cve_ent", "cve_mun", "cve_loc", "cve_ageb")
# Indicators summed in one stage: more sums and counts would not be compiled together.
CHUNK = 40
TOLERANCE = 0.5


def _reconcile_chunk(rows: DataFrame, indicators: tuple[str, ...]) -> DataFrame:
    depth = F.array_position(F.array(*map(F.lit, CP_GEO_LEVELS)), F.col("nivel_geografico")).cast("int") - 1
    whole = lambda path: F.forall(path, lambda code: code.isNotNull())
    row = F.struct("anio", depth.alias("depth"), F.array(*CODES).alias("codes"), F.struct(*indicators).alias("value"))
    rows = rows.groupBy("id_fuente").agg(F.any_value(row).alias("row")).select("row.*")  # copies count once
    totals = rows.where(F.col("depth") < len(CP_GEO_LEVELS) - 1).withColumn("path", F.slice("codes", 1, F.col("depth")))
    parts = rows.where("depth > 0").select("anio", (F.col("depth") - 1).alias("depth"), F.slice("codes", 1, F.col("depth") - 1).alias("path"), "value")
    sums = [f"sum(value.{c}) AS {c}_sum" for c in indicators] + [f"count(value.{c}) AS {c}_n" for c in indicators]
    summed = parts.where(whole(F.col("path"))).groupBy("anio", "depth", "path").agg(F.count(F.lit(1)).alias("parts"), *map(F.expr, sums))
    compared = totals.where(whole(F.col("path"))).join(summed, ["anio", "depth", "path"])
    each = ", ".join(f"struct('{c}' AS indicador, value.{c} AS total, {c}_sum AS part_sum, parts - {c}_n AS missing)" for c in indicators)
    long = compared.select("anio", "depth", F.expr(f"inline(array({each}))")).where("total IS NOT NULL AND part_sum IS NOT NULL")
    apart = F.col("part_sum") - F.col("total")
    return long.groupBy("anio", "depth", "indicador").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.abs(apart) <= TOLERANCE).alias("matching"),
        F.count_if(apart < -TOLERANCE).alias("parts_below"),
        F.count_if(apart > TOLERANCE).alias("parts_above"),
        F.sum("missing").alias("missing_parts"),
        F.sum("total").alias("published_total"),
        F.sum("part_sum").alias("parts_total"),
    )


def reconcile(rows: DataFrame, indicators: tuple[str, ...] = ADDITIVE_INDICATORS) -> DataFrame:
    """Comparison of every total among staged census rows with the rows one level finer inside it.

    Each row knows the codes of the area that it is part of, so the parts of all totals of all levels are
    summed in one grouping; totals then look up their sums. A NULL code matches nothing. A total counts
    where it and at least one part have a value; NULL parts add nothing and are counted as missing.
    Indicators are handled in chunks, each of which reads its own columns only.
    """
    chunks = [indicators[start : start + CHUNK] for start in range(0, len(indicators), CHUNK)]
    result = reduce(DataFrame.union, (_reconcile_chunk(rows, chunk) for chunk in chunks))
    level = F.element_at(F.array(*map(F.lit, CP_GEO_LEVELS)), F.col("depth") + 1)
    return result.select("anio", level.alias("nivel_geografico"), *result.columns[2:])


def population_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """The comparison for every additive indicator of the raw population census."""
    return reconcile(stage_population_census(read_source(spark, location, "cp_datos"), ADDITIVE_INDICATORS))


# Reference SQL (DuckDB): one row per census row and indicator, joined with the rows that it is part of.
POPULATION_RECONCILIATION_SQL = f"""
WITH staged AS (
    SELECT DISTINCT ON (id) anio, trim(entidad) AS e, trim(mun) AS m, trim(loc) AS l, trim(ageb) AS a, trim(mza) AS z,
           {", ".join(ADDITIVE_INDICATORS)} FROM cp_datos),
placed AS (
    SELECT CASE WHEN e = '00' THEN 0 WHEN m = '000' AND l = '0000' THEN 1 WHEN l = '0000' AND a = '0000' AND z = '000' THEN 2
                WHEN a = '0000' AND z = '000' THEN 3 WHEN z = '000' THEN 4 ELSE 5 END AS depth, * FROM staged),
long AS (FROM placed UNPIVOT INCLUDE NULLS (v FOR indicador IN ({", ".join(ADDITIVE_INDICATORS)}))),
sums AS (
    SELECT t.anio, t.depth, t.indicador, t.v AS total, sum(p.v) AS parts, count(*) - count(p.v) AS missing
    FROM (SELECT *, row_number() OVER () AS n FROM long WHERE depth < 5 AND v IS NOT NULL) t
    JOIN long p ON p.anio = t.anio AND p.depth = t.depth + 1 AND p.indicador = t.indicador
         AND (t.depth < 1 OR p.e = t.e) AND (t.depth < 2 OR p.m = t.m) AND (t.depth < 3 OR p.l = t.l) AND (t.depth < 4 OR p.a = t.a)
    GROUP BY t.n, t.anio, t.depth, t.indicador, t.v HAVING count(p.v) > 0)
SELECT anio, ['nacional', 'entidad', 'municipio', 'localidad', 'ageb'][depth + 1] AS nivel_geografico, indicador, count(*) AS compared,
       count(*) FILTER (abs(parts - total) <= 0.5) AS matching, count(*) FILTER (parts - total < -0.5) AS parts_below,
       count(*) FILTER (parts - total > 0.5) AS parts_above, sum(missing)::BIGINT AS missing_parts, sum(total) AS published_total, sum(parts) AS parts_total
FROM sums GROUP BY ALL"""
