"""Federal allocations per inhabitant of each state.

The allocations are yearly (2020 onwards) while the population census is taken once a
decade, so each allocation year is paired with the most recent census at or before it:
an as-of lookup per state. Both sides are aggregated to one row per (year, state) first,
then the as-of step is a window over the union of the two, ordered by year, per state:
no pairs of rows are formed, and a state that holds a large share of the allocation
records is still one row per year when it reaches the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.operators.lookups import lookup
from statmart.plans.models import MODELS_SQL, Pipeline
from statmart.plans.population import published_state_totals
from statmart.plans.yearly_money import YEARLY_STATE_MONEY_CTE, yearly_state_money

# Population indicator used as the denominator: total population.
POPULATION_INDICATOR = "pobtot"


def latest_at_or_before(events: DataFrame, reference: DataFrame, key: str, time: str, carried: list[str]) -> DataFrame:
    """Each ``events`` row with the ``carried`` columns of the latest ``reference`` row of
    its ``key`` whose ``time`` is at or before the event's ``time`` (NULL when none).

    A reference row and an event at the same time match. ``time`` of the reference rows is
    carried as ``<time>_ref``. NULL keys or times never match. Rows are combined in one
    window partitioned by ``key`` and ordered by ``time``, so each key's rows must be few
    (pre-aggregate both sides to one row per key and time).
    """
    ref_time = f"{time}_ref"
    carried_struct = F.struct(F.col(time).alias(ref_time), *[F.col(c) for c in carried])
    ref = reference.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("__key"), F.col(time).alias("__t"), F.lit(0).alias("__side"), carried_struct.alias("__ref"),
        F.lit(None).cast(events.schema.simpleString()).alias("__event"),
    )
    ev = events.select(
        F.col(key).alias("__key"), F.col(time).alias("__t"), F.lit(1).alias("__side"),
        F.lit(None).cast(ref.schema["__ref"].dataType).alias("__ref"), F.struct(*events.columns).alias("__event"),
    )
    w = Window.partitionBy("__key").orderBy(F.asc_nulls_first("__t"), "__side").rowsBetween(Window.unboundedPreceding, 0)
    both = ref.unionByName(ev).withColumn("__latest", F.last("__ref", ignorenulls=True).over(w))
    # An event with a NULL time sorts before every reference row of its key: no match.
    latest = F.when(F.col("__t").isNotNull() & F.col("__key").isNotNull(), F.col("__latest"))
    out = both.where(F.col("__side") == 1).select("__event.*", latest.alias("__m"))
    return out.select(*events.columns, F.col(f"__m.{ref_time}"), *[F.col(f"__m.{c}") for c in carried])


def allocations_per_inhabitant(spark: SparkSession, location: str) -> DataFrame:
    """Money allocated to each state in each year, divided by the state's population.

    ``monto`` is the year's total of the state's latest allocation records; ``anio_censo``
    and ``poblacion`` come from the latest census at or before that year with a published
    state total (an ambiguous total gives a NULL ``poblacion``). ``monto_por_habitante``
    is NULL when the population is missing or zero.
    """
    p = Pipeline(spark, location)
    money = yearly_state_money(p["int_dof__asignaciones"])
    population = published_state_totals(p, POPULATION_INDICATOR).withColumnRenamed("total_entidad", "poblacion")
    paired = latest_at_or_before(money, population, "cve_ent", "anio", ["poblacion"]).withColumnRenamed("anio_ref", "anio_censo")
    named = lookup(paired, p["dim_entidades"], [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    per_head = F.when(F.col("poblacion") > 0, F.col("monto") / F.col("poblacion"))
    return named.select(
        "anio", "cve_ent", "nombre_entidad", "monto", "anio_censo", "poblacion", per_head.alias("monto_por_habitante")
    ).orderBy("anio", "cve_ent")


# Reference SQL (DuckDB) of the allocations per inhabitant, using DuckDB's own as-of join.
ALLOCATIONS_PER_INHABITANT_SQL = (
    MODELS_SQL
    + f""",
{YEARLY_STATE_MONEY_CTE},
state_totals AS (
    SELECT anio AS anio_censo, cve_ent, CASE WHEN min(valor) = max(valor) THEN min(valor) END AS poblacion
    FROM fct_censo_poblacion_entidad WHERE indicador = '{POPULATION_INDICATOR}' GROUP BY anio, cve_ent
)
SELECT m.anio, m.cve_ent, e.nombre_entidad, m.monto, s.anio_censo, s.poblacion,
       CASE WHEN s.poblacion > 0 THEN m.monto / s.poblacion END AS monto_por_habitante
FROM money m
ASOF LEFT JOIN state_totals s ON m.cve_ent = s.cve_ent AND m.anio >= s.anio_censo
LEFT JOIN dim_entidades e ON e.cve_ent = m.cve_ent"""
)
