"""The federal money of each state and year, with corrections counted once.

The gazette publishes a corrected allocation as a further record, and records can arrive more
than once. Of each fund, year and state only the latest record counts here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import MONTHS

RECORD_KEY = ("anio", "cve_ent", "ramo", "anexo", "fondo")


def yearly_state_money(valid: DataFrame) -> DataFrame:
    """``monto`` for each ``anio`` and ``cve_ent``: the monthly amounts of the latest records.

    The latest record of a combination is the one with the greatest ``id_fuente``. A record
    without any monthly amount adds nothing, and replaces the earlier ones all the same.
    """
    some = F.coalesce(*[F.col(m) for m in MONTHS]).isNotNull()
    total = sum((F.coalesce(F.col(m), F.lit(0)) for m in MONTHS), F.lit(0)).cast("double")
    records = valid.select(*RECORD_KEY, "id_fuente", F.when(some, total).alias("total"))
    latest = records.groupBy(*RECORD_KEY).agg(F.max_by("total", "id_fuente").alias("total"))
    return latest.where(F.col("total").isNotNull()).groupBy("anio", "cve_ent").agg(F.sum("total").alias("monto"))


# Reference SQL (DuckDB): the same money as a common table expression over the models.
YEARLY_STATE_MONEY_CTE = f"""money AS (
    SELECT anio, cve_ent, sum(total) AS monto FROM (
        SELECT anio, cve_ent,
               CASE WHEN coalesce({", ".join(MONTHS)}) IS NOT NULL THEN {" + ".join(f"coalesce({m}, 0)" for m in MONTHS)} END AS total
        FROM int_dof__asignaciones
        QUALIFY row_number() OVER (PARTITION BY {", ".join(RECORD_KEY)} ORDER BY id_fuente DESC) = 1)
    WHERE total IS NOT NULL GROUP BY anio, cve_ent)"""
