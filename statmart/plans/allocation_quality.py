"""Consistency reports over the published federal allocations.

The publisher prints, for every fund, year and state, an annual amount next to twelve
monthly amounts, and republishes a record when it corrects it (same fund, year and
state, a new record id and a later date). The charts add every valid record, so both
kinds of inconsistency change the numbers a reader sees. These reports find them:

* :func:`annual_month_gaps` lists the records whose annual amount differs from the sum
  of their months;
* :func:`republished_allocations` lists the fund, year and state combinations that were
  published more than once, with what each publication says.

Both read the valid allocation rows (resolved state, neither a total nor a consolidated
row), are row-wise until one grouping shuffle with map-side partial aggregation, and
never gather a group's rows in one place: a fund republished many times still costs
one partial aggregate row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.domain import MONTHS
from statmart.operators.lookups import lookup
from statmart.operators.ordering import sort_keys
from statmart.plans.models import MODELS_SQL, Pipeline

# Amounts are published in pesos with two decimals: half a cent separates a real
# difference from the rounding of a sum of floating-point numbers.
AMOUNT_TOLERANCE = 0.005

ALLOCATION_KEY = ("anio", "cve_ent", "ramo", "anexo", "fondo")


def _month_sum_and_count(df: DataFrame) -> DataFrame:
    """Add the sum of the non-NULL months (NULL when none is set) and their number."""
    paid = sum(F.when(F.col(m).isNotNull(), 1).otherwise(0) for m in MONTHS)
    total = sum(F.coalesce(F.col(m), F.lit(0.0)) for m in MONTHS)
    return df.withColumn("meses_con_monto", paid.cast("int")).withColumn(
        "suma_meses", F.when(F.col("meses_con_monto") > 0, total)
    )


def annual_month_gaps(spark: SparkSession, location: str, tolerance: float = AMOUNT_TOLERANCE) -> DataFrame:
    """Valid allocation records whose annual amount disagrees with the sum of their months.

    One row per record id (exact copies of a record are counted in ``copias``). A record
    disagrees when exactly one of the annual amount and the month sum is NULL, or when
    they differ by more than ``tolerance``. ``diferencia`` is annual minus months.
    """
    p = Pipeline(spark, location)
    rows = _month_sum_and_count(p["int_dof__asignaciones"])
    diff = F.col("anual") - F.col("suma_meses")
    one_missing = F.col("anual").isNull() != F.col("suma_meses").isNull()
    gaps = rows.where(one_missing | (F.abs(diff) > F.lit(tolerance))).withColumn("diferencia", diff)
    per_record = gaps.groupBy(
        "id_fuente", *ALLOCATION_KEY, "anual", "suma_meses", "meses_con_monto", "diferencia"
    ).agg(F.count(F.lit(1)).cast("int").alias("copias"))
    named = lookup(per_record, p["dim_entidades"], [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    order = [(c, False) for c in (*ALLOCATION_KEY, "id_fuente")]
    return named.select(
        "anio", "cve_ent", "nombre_entidad", "ramo", "anexo", "fondo", "id_fuente",
        "anual", "suma_meses", "meses_con_monto", "diferencia", "copias",
    ).orderBy(*sort_keys(order=order))


def republished_allocations(spark: SparkSession, location: str) -> DataFrame:
    """Fund, year and state combinations published as more than one record.

    ``registros`` counts distinct record ids and ``copias_exactas`` the extra deliveries
    of a record with the same id. The first and last publication are the smallest and
    largest record id (corrections are appended with new ids); their dates and annual
    amounts are given as published. ``anual_sumado`` is what the charts add up for the
    combination: the annual amounts of all distinct records. A NULL annex or fund is a
    value of its own in the grouping.
    """
    p = Pipeline(spark, location)
    valid = p["int_dof__asignaciones"]
    # One row per record id first, so exact copies do not count as republications.
    records = valid.groupBy(*ALLOCATION_KEY, "id_fuente").agg(
        F.count(F.lit(1)).alias("__deliveries"),
        F.max("anual").alias("anual"),
        F.max("fecha_publicacion").alias("fecha_publicacion"),
    )
    first = F.struct("id_fuente", "anual", "fecha_publicacion")
    combos = records.groupBy(*ALLOCATION_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("registros"),
        F.sum(F.col("__deliveries") - 1).cast("int").alias("copias_exactas"),
        F.min(first).alias("__first"),
        F.max(first).alias("__last"),
        F.sum("anual").alias("anual_sumado"),
    ).where(F.col("registros") > 1)
    named = lookup(combos, p["dim_entidades"], [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    return named.select(
        *ALLOCATION_KEY[:2], "nombre_entidad", *ALLOCATION_KEY[2:], "registros", "copias_exactas",
        F.col("__first.id_fuente").alias("primer_id"),
        F.col("__first.fecha_publicacion").alias("primera_fecha"),
        F.col("__first.anual").alias("primer_anual"),
        F.col("__last.id_fuente").alias("ultimo_id"),
        F.col("__last.fecha_publicacion").alias("ultima_fecha"),
        F.col("__last.anual").alias("ultimo_anual"),
        "anual_sumado",
    ).orderBy(*sort_keys(order=[(c, False) for c in ALLOCATION_KEY]))


_MONTH_SUM_SQL = " + ".join(f"coalesce({m}, 0)" for m in MONTHS)
_MONTH_COUNT_SQL = " + ".join(f"({m} IS NOT NULL)::INT" for m in MONTHS)

# Reference SQL (DuckDB): records whose annual amount disagrees with their months.
ANNUAL_MONTH_GAPS_SQL = (
    MODELS_SQL
    + f""",
gap_rows AS (
    SELECT *, CASE WHEN meses_con_monto > 0 THEN month_total END AS suma_meses FROM (
        SELECT *, {_MONTH_SUM_SQL} AS month_total, {_MONTH_COUNT_SQL} AS meses_con_monto FROM int_dof__asignaciones)
),
gaps AS (
    SELECT id_fuente, anio, cve_ent, ramo, anexo, fondo, anual, suma_meses, meses_con_monto,
           anual - suma_meses AS diferencia, count(*)::INT AS copias
    FROM gap_rows
    WHERE (anual IS NULL) <> (suma_meses IS NULL) OR abs(anual - suma_meses) > {AMOUNT_TOLERANCE}
    GROUP BY ALL
)
SELECT g.anio, g.cve_ent, e.nombre_entidad, g.ramo, g.anexo, g.fondo, g.id_fuente, g.anual, g.suma_meses,
       g.meses_con_monto, g.diferencia, g.copias
FROM gaps g LEFT JOIN dim_entidades e ON g.cve_ent = e.cve_ent"""
)

# Reference SQL (DuckDB): combinations published as more than one record.
REPUBLISHED_ALLOCATIONS_SQL = (
    MODELS_SQL
    + """,
records AS (
    SELECT anio, cve_ent, ramo, anexo, fondo, id_fuente, count(*) AS deliveries, max(anual) AS anual,
           max(fecha_publicacion) AS fecha_publicacion
    FROM int_dof__asignaciones GROUP BY anio, cve_ent, ramo, anexo, fondo, id_fuente
),
combos AS (
    SELECT anio, cve_ent, ramo, anexo, fondo, count(*)::INT AS registros, sum(deliveries - 1)::INT AS copias_exactas,
           min(id_fuente) AS primer_id, max(id_fuente) AS ultimo_id, sum(anual) AS anual_sumado
    FROM records GROUP BY anio, cve_ent, ramo, anexo, fondo HAVING count(*) > 1
)
SELECT c.anio, c.cve_ent, e.nombre_entidad, c.ramo, c.anexo, c.fondo, c.registros, c.copias_exactas,
       c.primer_id, f.fecha_publicacion AS primera_fecha, f.anual AS primer_anual,
       c.ultimo_id, l.fecha_publicacion AS ultima_fecha, l.anual AS ultimo_anual, c.anual_sumado
FROM combos c
JOIN records f ON f.id_fuente = c.primer_id AND f.anio = c.anio AND f.cve_ent = c.cve_ent AND f.ramo IS NOT DISTINCT FROM c.ramo
    AND f.anexo IS NOT DISTINCT FROM c.anexo AND f.fondo IS NOT DISTINCT FROM c.fondo
JOIN records l ON l.id_fuente = c.ultimo_id AND l.anio = c.anio AND l.cve_ent = c.cve_ent AND l.ramo IS NOT DISTINCT FROM c.ramo
    AND l.anexo IS NOT DISTINCT FROM c.anexo AND l.fondo IS NOT DISTINCT FROM c.fondo
LEFT JOIN dim_entidades e ON c.cve_ent = e.cve_ent"""
)
