"""Year-over-year change of the federal money each state receives.

The allocation records are summed to one row per (year, state) before any window, so the window that looks back one year holds a handful of rows per state however many
records a state has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.operators.lookups import lookup
from statmart.plans.models import MODELS_SQL, Pipeline
from statmart.plans.yearly_money import YEARLY_STATE_MONEY_CTE, yearly_state_money


def previous_year_value(df: DataFrame, key: str, year: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the same key's row for exactly ``year - 1``.

    ``df`` holds at most one row per (key, year), so each window partition is one row
    per year of its key. A NULL key or year, or a missing previous year, gives NULL.
    """
    w = Window.partitionBy(key).orderBy(F.asc_nulls_first(year))
    follows = F.col(key).isNotNull() & (F.lag(year).over(w) == F.col(year) - 1)
    return df.withColumn(name, F.when(follows, F.lag(value).over(w)))


def yearly_change_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Each state's yearly allocated money, the previous calendar year's, and the change.

    ``monto_anio_anterior`` is the state's total for exactly ``anio - 1`` (NULL when that
    year has no rows); ``variacion`` is ``monto / monto_anio_anterior - 1``, NULL when the
    previous total is missing or not positive. Amounts are nominal pesos.
    """
    p = Pipeline(spark, location)
    money = yearly_state_money(p["int_dof__asignaciones"])
    with_prev = previous_year_value(money, "cve_ent", "anio", "monto", "monto_anio_anterior")
    change = F.when(F.col("monto_anio_anterior") > 0, F.col("monto") / F.col("monto_anio_anterior") - 1)
    named = lookup(with_prev, p["dim_entidades"], [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    return named.select(
        "anio", "cve_ent", "nombre_entidad", "monto", "monto_anio_anterior", change.alias("variacion")
    ).orderBy("cve_ent", "anio")


# Reference SQL (DuckDB) of the yearly change, pairing each year with the previous one by a join.
YEARLY_CHANGE_BY_STATE_SQL = (
    MODELS_SQL
    + f""",
{YEARLY_STATE_MONEY_CTE}
SELECT m.anio, m.cve_ent, e.nombre_entidad, m.monto, prev.monto AS monto_anio_anterior,
       CASE WHEN prev.monto > 0 THEN m.monto / prev.monto - 1 END AS variacion
FROM money m
LEFT JOIN money prev ON prev.cve_ent = m.cve_ent AND prev.anio = m.anio - 1
LEFT JOIN dim_entidades e ON e.cve_ent = m.cve_ent"""
)
