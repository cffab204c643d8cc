"""Intermediate models: hierarchy, level selection, valid rows and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import CE_INDICATORS, MONTHS, SCIAN_COMPOSITE_SECTORS
from statmart.functions.codes import ancestor_code, sector_of
from statmart.functions.keys import surrogate_key
from statmart.operators.lookups import attach_level
from statmart.operators.reshape import pass_through
from statmart.operators.selection import drop_flagged, select_level

CE_KEY_COLUMNS = ("anio", "nivel_geografico", "cve_ent", "cve_mun", "codigo_actividad", "id_estrato")


def economic_census_with_hierarchy(
    staged: DataFrame,
    activities: DataFrame,
    indicators: Sequence[str] = CE_INDICATORS,
    key_columns: Sequence[str] = CE_KEY_COLUMNS,
    with_subrama: bool = True,
    with_stratum: bool = True,
    composites: Sequence = SCIAN_COMPOSITE_SECTORS,
) -> DataFrame:
    """Attach the industry level by code (inner join), derive the code hierarchy and key.

    Rows whose activity code is NULL or missing from the catalogue are dropped; the
    source's own hierarchy columns are discarded in favour of the derived ones.
    """
    cat = activities.select("codigo", F.lower("clasificador").alias("nivel_scian"))
    joined = attach_level(staged, cat, "codigo_actividad", "codigo", [("nivel_scian", "nivel_scian")])
    code, level = F.col("codigo_actividad"), F.col("nivel_scian")
    hierarchy = [
        sector_of(code, composites).alias("codigo_sector"),
        ancestor_code(code, level, 3, ("subsector", "rama", "subrama", "clase")).alias("codigo_subsector"),
        ancestor_code(code, level, 4, ("rama", "subrama", "clase")).alias("codigo_rama"),
    ]
    if with_subrama:
        hierarchy.append(ancestor_code(code, level, 5, ("subrama", "clase")).alias("codigo_subrama"))
    keys = ["anio", "nivel_geografico", "cve_ent", "cve_mun", "codigo_actividad"] + (["id_estrato"] if with_stratum else [])
    return joined.select(
        surrogate_key(joined, key_columns).alias("censo_economico_sk"),
        *pass_through(joined, keys),
        joined["nivel_scian"],
        *hierarchy,
        *pass_through(joined, indicators),
    )


def population_totals(staged: DataFrame, level: str, key_name: str, key_columns: Sequence[str]) -> DataFrame:
    """The publisher's own totals for one level, with a surrogate key in front."""
    rows = select_level(staged, "nivel_geografico", level)
    return rows.select(surrogate_key(rows, key_columns).alias(key_name), *pass_through(rows, rows.columns))


def population_state_totals(staged: DataFrame) -> DataFrame:
    return population_totals(staged, "entidad", "censo_poblacion_ent_sk", ("anio", "cve_ent"))


def population_municipal_totals(staged: DataFrame) -> DataFrame:
    return population_totals(staged, "municipio", "censo_poblacion_mun_sk", ("anio", "cve_ent", "cve_mun"))


ALLOCATION_KEY_COLUMNS = ("anio", "ramo", "anexo", "fondo", "cve_ent")


def valid_allocations(staged: DataFrame, key_name: str = "asignacion_sk") -> DataFrame:
    """Rows with a resolved state that are neither totals nor consolidated rows.

    A NULL flag drops the row. Repeats and later corrections are all kept, so the key
    is not unique.
    """
    rows = drop_flagged(staged, "cve_ent", ("es_total", "es_consolidado"))
    return rows.select(surrogate_key(rows, ALLOCATION_KEY_COLUMNS).alias(key_name), *pass_through(rows, rows.columns))


ALLOCATION_FACT_COLUMNS = ("asignacion_sk", "anio", "cve_ent", "ramo", "anexo", "fondo", "anual", *MONTHS)
