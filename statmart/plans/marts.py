"""Mart tables: dimensions and facts of the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import CE_KEY_INDICATORS, MONTHS, SCIAN_COMPOSITE_SECTORS
from statmart.functions.codes import branch_label, month_number, parent_code, sector_of
from statmart.functions.text import short_name, unit_in_parentheses
from statmart.operators.aggregates import distinct_rows
from statmart.operators.lookups import flag_members, lookup
from statmart.operators.ordering import latest_per_key
from statmart.operators.reshape import unpivot_columns
from statmart.plans.intermediate import ALLOCATION_FACT_COLUMNS


def state_dimension(geography: DataFrame) -> DataFrame:
    """Distinct (state code, state name); a code spelled two ways gives two rows."""
    return distinct_rows(geography, ["cve_ent", "nombre_entidad"])


def municipality_dimension(geography: DataFrame) -> DataFrame:
    return geography.select("cvegeo", "cve_ent", "cve_mun", "nombre_entidad", "nombre_municipio")


def strata_dimension(strata: DataFrame) -> DataFrame:
    return strata.select("id_estrato", "descripcion")


def industry_dimension(
    activities: DataFrame,
    composites: Sequence = SCIAN_COMPOSITE_SECTORS,
    parent_prefixes: Sequence[tuple[str, int]] = (("rama", 3), ("subrama", 4), ("clase", 5)),
) -> DataFrame:
    """Industry tree: level, parent code, sector code and the sector's description.

    The sector description is a second-role lookup into the same catalogue restricted
    to sector entries.
    """
    acts = activities.select("codigo", "descripcion", F.lower("clasificador").alias("nivel"))
    tree = acts.select(
        "codigo",
        "descripcion",
        "nivel",
        parent_code("codigo", "nivel", parent_prefixes, composites).alias("codigo_padre"),
        sector_of("codigo", composites).alias("codigo_sector"),
    )
    sectors = acts.where(F.col("nivel") == "sector")
    out = lookup(tree, sectors, [("codigo_sector", "codigo")], [("descripcion", "descripcion_sector")])
    return out.select("codigo", "descripcion", "nivel", "codigo_padre", "codigo_sector", "descripcion_sector")


NEWEST_ENTRY_ORDER = (("anio", True), ("descripcion", False), ("tipo_dato", False))


def newest_dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """One entry per indicator name: the newest edition, ties broken by description then type."""
    return latest_per_key(dictionary, ["nombre_columna"], NEWEST_ENTRY_ORDER)


def economic_indicator_dimension(
    dictionary: DataFrame,
    key_indicators: Sequence[str] | DataFrame = CE_KEY_INDICATORS,
    short_name_stops: str = "(:",
) -> DataFrame:
    """Newest description per indicator with its short name, unit and key flag.

    ``key_indicators`` is either a fixed list or a table of member names.
    """
    newest = newest_dictionary_entries(dictionary).select(
        "nombre_columna",
        "descripcion",
        short_name("descripcion", short_name_stops).alias("descripcion_corta"),
        unit_in_parentheses("descripcion").alias("unidad"),
        "tipo_dato",
        F.col("anio").alias("anio_descripcion"),
    )
    if isinstance(key_indicators, DataFrame):
        flagged = flag_members(newest, "nombre_columna", key_indicators, "nombre_columna", "es_indicador_clave")
    else:
        flagged = newest.withColumn(
            "es_indicador_clave", F.coalesce(F.col("nombre_columna").isin(list(key_indicators)), F.lit(False))
        )
    return flagged.select(
        "nombre_columna", "descripcion", "descripcion_corta", "unidad", "tipo_dato", "anio_descripcion", "es_indicador_clave"
    )


def population_indicator_dimension(dictionary: DataFrame) -> DataFrame:
    return newest_dictionary_entries(dictionary).select(
        "nombre_columna", "descripcion", "tipo_dato", F.col("anio").alias("anio_descripcion")
    )


def fund_dimension(allocations: DataFrame) -> DataFrame:
    """Distinct (branch, annex, fund) of valid allocations with a known branch, labelled."""
    funds = distinct_rows(allocations.where(F.col("ramo").isNotNull()), ["ramo", "anexo", "fondo"])
    return funds.select("ramo", "anexo", "fondo", branch_label("ramo").alias("tipo_ramo"))


def population_state_fact(
    totals: DataFrame, indicators: Sequence[str], states: DataFrame, indicator_dim: DataFrame
) -> DataFrame:
    """Long state-level population fact with the state name and indicator description.

    Names come from the dimensions, never from the census row. The state name is joined
    before the unpivot, on one row per state total instead of one per indicator.
    """
    named = lookup(totals, states, [("cve_ent", "cve_ent")], [("nombre_entidad", "__nombre_entidad")])
    long = unpivot_columns(named, ["anio", "cve_ent", "__nombre_entidad"], indicators, "indicador", "valor")
    long = long.withColumn("indicador", F.lower("indicador"))
    out = lookup(long, indicator_dim, [("indicador", "nombre_columna")], [("descripcion", "descripcion")])
    return out.select("anio", "cve_ent", F.col("__nombre_entidad").alias("nombre_entidad"), "indicador", "descripcion", "valor")


def population_municipal_fact(
    totals: DataFrame,
    indicators: Sequence[str],
    states: DataFrame,
    municipalities: DataFrame,
    indicator_dim: DataFrame,
) -> DataFrame:
    """Long municipal population fact labelled from the state and municipality dimensions."""
    keyed = totals.withColumn("__cvegeo", F.concat("cve_ent", "cve_mun"))
    named = lookup(keyed, states, [("cve_ent", "cve_ent")], [("nombre_entidad", "__nombre_entidad")])
    named = lookup(named, municipalities, [("__cvegeo", "cvegeo")], [("nombre_municipio", "__nombre_municipio")])
    ids = ["anio", "cve_ent", "__nombre_entidad", "cve_mun", "__nombre_municipio", "__cvegeo"]
    long = unpivot_columns(named, ids, indicators, "indicador", "valor")
    long = long.withColumn("indicador", F.lower("indicador"))
    out = lookup(long, indicator_dim, [("indicador", "nombre_columna")], [("descripcion", "descripcion")])
    return out.select(
        "anio",
        "cve_ent",
        F.col("__nombre_entidad").alias("nombre_entidad"),
        "cve_mun",
        F.col("__nombre_municipio").alias("nombre_municipio"),
        F.col("__cvegeo").alias("cvegeo_municipio"),
        "indicador",
        "descripcion",
        "valor",
    )


def annual_allocation_fact(valid: DataFrame) -> DataFrame:
    """One row per valid allocation record with its annual and twelve monthly amounts."""
    return valid.select(*ALLOCATION_FACT_COLUMNS)


def fund_branch_type(ramo="ramo", anexo="anexo", fondo="fondo"):
    """Branch type of a row as the fund dimension assigns it.

    The fund dimension holds every (ramo, anexo, fondo) of the valid rows with a known
    branch, so a valid row finds its own entry exactly when all three are set; the label
    is therefore a function of the row and needs no join (nor a shuffle of a dimension
    that grows with the data).
    """
    known = F.col(ramo).isNotNull() & F.col(anexo).isNotNull() & F.col(fondo).isNotNull()
    return F.when(known, branch_label(ramo))


MONTHLY_COLUMNS = ("anio", "cve_ent", "nombre_entidad", "ramo", "anexo", "fondo", "tipo_ramo", "mes_nombre", "mes_numero", "monto")


def monthly_allocation_fact(
    annual: DataFrame, states: DataFrame, funds: DataFrame | None = None, months: Sequence[str] = MONTHS
) -> DataFrame:
    """One row per allocation record and month with an amount, labelled.

    ``funds`` may be given to label from a stored fund dimension (plain equality on the
    three keys); by default the label is derived per row, which is equivalent when the
    dimension was built from the same valid rows. ``months`` restricts the unpivot to
    some month columns (a month filter applied before the rows multiply).
    """
    named = lookup(annual, states, [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    if funds is None:
        named = named.withColumn("tipo_ramo", fund_branch_type())
    else:
        named = lookup(named, funds, [("ramo", "ramo"), ("anexo", "anexo"), ("fondo", "fondo")], [("tipo_ramo", "tipo_ramo")])
    ids = ["anio", "cve_ent", "nombre_entidad", "ramo", "anexo", "fondo", "tipo_ramo"]
    long = unpivot_columns(named, ids, list(months), "mes_nombre", "monto")
    return long.select(*ids[:7], "mes_nombre", month_number("mes_nombre").cast("int").alias("mes_numero"), "monto")
