"""Data behind the economic-census dashboard.

The charts read a long, labelled view of the wide census fact (one row per fact row and
non-NULL indicator). Building that view in full multiplies every row by 98, so a
selection is applied as early as its column allows:

* year, geographic level and industry level filter the wide fact (the industry label
  is mapped back to the stored level, so the filter reaches the scan);
* state, municipality and sector names filter the labelled wide rows, turning their
  lookups into inner joins;
* the indicator selection is resolved against the indicator dimension (a bounded list
  of at most 98 names) and only those columns are unpivoted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.domain import CE_INDICATORS
from statmart.functions.codes import level_label, levels_for_labels
from statmart.operators.aggregates import aggregate, distinct_options, ordered_text, total
from statmart.operators.lookups import lookup
from statmart.operators.ordering import page, top_k
from statmart.operators.reshape import any_not_null, pass_through, unpivot_columns
from statmart.operators.selection import apply_selection, search_rows
from statmart.plans.models import MODELS_SQL, Pipeline

DEFAULT_SELECTION: dict[str, list[Any]] = {
    "anio": [2024],
    "nivel_geografico": ["municipio"],
    "nombre_entidad": ["Jalisco"],
    "descripcion_corta": ["Clave de la unidad económica"],
    "nivel_scian": ["1. Sector"],
    "nombre_municipio": [],
    "descripcion_sector": [],
}
FILTERS = tuple(DEFAULT_SELECTION)
NO_SELECTION: dict[str, list[Any]] = {k: [] for k in FILTERS}

SWITCHBOARD_COLUMNS = (
    "anio",
    "nivel_geografico",
    "cve_ent",
    "nombre_entidad",
    "cve_mun",
    "nombre_municipio",
    "codigo_actividad",
    "descripcion_actividad",
    "nivel_scian",
    "codigo_sector",
    "descripcion_sector",
    "descripcion_corta",
    "unidad_indicador",
    "indicador",
    "valor",
)
FACT_KEYS = ("anio", "nivel_geografico", "cve_ent", "cve_mun", "codigo_actividad", "nivel_scian", "codigo_sector")


def _selection(selection: Mapping[str, Sequence[Any]] | None, **fixed: Sequence[Any]) -> dict[str, list[Any]]:
    sel = {k: list(v) for k, v in DEFAULT_SELECTION.items()}
    if selection is not None:
        unknown = set(selection) - set(FILTERS)
        if unknown:
            raise KeyError(f"unknown census filters: {sorted(unknown)}")
        sel.update({k: list(v) for k, v in selection.items()})
    sel.update({k: list(v) for k, v in fixed.items()})
    return sel


def labelled_fact(pipeline: Pipeline, selection: Mapping[str, Sequence[Any]], indicators: Sequence[str]) -> DataFrame:
    """Wide fact rows kept by the selection's key filters, with every label attached."""
    wide = pipeline.economic_fact(list(indicators))
    fact = wide.select(*pass_through(wide, [*FACT_KEYS, *indicators]))
    if selection.get("anio"):
        fact = fact.where(F.col("anio").isin(list(selection["anio"])))
    if selection.get("nivel_geografico"):
        fact = fact.where(F.col("nivel_geografico").isin(list(selection["nivel_geografico"])))
    if selection.get("nivel_scian"):
        fact = fact.where(F.col("nivel_scian").isin(levels_for_labels(selection["nivel_scian"])))
    scian = pipeline["dim_scian"]
    out = lookup(fact, pipeline["dim_entidades"], [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    out = lookup(
        out,
        pipeline["dim_municipios"],
        [(F.concat(F.col("cve_ent"), F.col("cve_mun")), "cvegeo")],
        [("nombre_municipio", "nombre_municipio")],
    )
    out = lookup(out, scian, [("codigo_actividad", "codigo")], [("descripcion", "descripcion_actividad")])
    out = lookup(
        out, scian.where(F.col("nivel") == "sector"), [("codigo_sector", "codigo")], [("descripcion", "descripcion_sector")]
    )
    for col in ("nombre_entidad", "nombre_municipio", "descripcion_sector"):
        if selection.get(col):
            out = out.where(F.col(col).isin(list(selection[col])))
    return out


def selected_indicators(pipeline: Pipeline, short_names: Sequence[str]) -> list[str]:
    """Indicator columns whose short name is selected (all 98 when nothing is selected).

    Reads the indicator dimension, which holds at most one row per indicator, so the
    collected list is bounded by the width of the census.
    """
    if not short_names:
        return list(CE_INDICATORS)
    dim = pipeline["dim_ce_indicadores"]
    rows = dim.where(F.col("descripcion_corta").isin(list(short_names))).select("nombre_columna").distinct().collect()
    names = {r[0] for r in rows}
    return [c for c in CE_INDICATORS if c in names]


def switchboard(
    spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, pipeline: Pipeline | None = None
) -> DataFrame:
    """Long labelled census rows kept by the selection (all rows for an empty selection)."""
    p = pipeline or Pipeline(spark, location)
    sel = {k: list(v) for k, v in (selection if selection is not None else NO_SELECTION).items()}
    indicators = selected_indicators(p, sel.get("descripcion_corta", []))
    nothing_selected = not indicators
    if nothing_selected:
        # No indicator carries a selected short name: keep the schema, return no rows.
        indicators = list(CE_INDICATORS[:1])
    wide = labelled_fact(p, sel, indicators)
    if nothing_selected:
        wide = wide.where(F.lit(False))
    ids = [
        "anio",
        "nivel_geografico",
        "cve_ent",
        "nombre_entidad",
        "cve_mun",
        "nombre_municipio",
        "codigo_actividad",
        "descripcion_actividad",
        "nivel_scian",
        "codigo_sector",
        "descripcion_sector",
    ]
    long = unpivot_columns(wide, ids, indicators, "indicador", "valor")
    long = lookup(
        long,
        p["dim_ce_indicadores"],
        [("indicador", "nombre_columna")],
        [("descripcion_corta", "descripcion_corta"), ("unidad", "unidad_indicador")],
    )
    long = long.withColumn("nivel_scian", level_label("nivel_scian"))
    if sel.get("descripcion_corta"):
        long = long.where(F.col("descripcion_corta").isin(list(sel["descripcion_corta"])))
    if sel.get("nivel_scian"):
        long = long.where(F.col("nivel_scian").isin(list(sel["nivel_scian"])))
    return long.select(*SWITCHBOARD_COLUMNS)


def full_switchboard(spark: SparkSession, location: str) -> DataFrame:
    """Every fact row and non-NULL indicator, labelled; no selection applies."""
    return switchboard(spark, location, NO_SELECTION)


def selected_rows(spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None) -> DataFrame:
    """The labelled long rows behind the charts for a selection (the dashboard default)."""
    return switchboard(spark, location, _selection(selection))


def census_total(spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None) -> DataFrame:
    """Big number: sum of valor over the selected rows, NULL when none."""
    return total(selected_rows(spark, location, selection), "valor", "total")


def census_by_sector(spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, k: int = 50) -> DataFrame:
    """Treemap: sum by sector, always at sector level, the 50 largest."""
    rows = switchboard(spark, location, _selection(selection, nivel_scian=["1. Sector"]))
    agg = aggregate(rows, ["descripcion_sector"], "valor", "valor")
    return top_k(agg, [("valor", True), ("descripcion_sector", False)], k)


SUMMARY_KEYS = ("nivel_scian", "descripcion_sector", "descripcion_corta")
SUMMARY_ORDER = (("valor", True), ("nivel_scian", False), ("descripcion_sector", False), ("descripcion_corta", False))
DETAIL_KEYS = ("nivel_scian", "descripcion_actividad", "descripcion_corta")
DETAIL_ORDER = (("valor", True), ("nivel_scian", False), ("descripcion_actividad", False), ("descripcion_corta", False))


def sector_summary(spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, k: int = 1000) -> DataFrame:
    """Sums by level, sector and indicator at sector level, largest first, capped."""
    rows = switchboard(spark, location, _selection(selection, nivel_scian=["1. Sector"]))
    agg = aggregate(rows, list(SUMMARY_KEYS), "valor", "valor")
    return top_k(agg, SUMMARY_ORDER, k)


def sector_summary_page(
    spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, number: int = 1, size: int = 100
) -> DataFrame:
    """One page of the sector summary, with each row's 1-based position."""
    out = page(sector_summary(spark, location, selection), SUMMARY_ORDER, number, size)
    return out.select("row_number", *SUMMARY_KEYS, "valor").orderBy("row_number")


def activity_detail(spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, k: int = 1000) -> DataFrame:
    """Sums by level, activity description and indicator at the selected level, capped."""
    rows = selected_rows(spark, location, selection)
    agg = aggregate(rows, list(DETAIL_KEYS), "valor", "valor")
    return top_k(agg, DETAIL_ORDER, k)


def activity_detail_page(
    spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, number: int = 1, size: int = 100
) -> DataFrame:
    """One page of the activity detail, with each row's 1-based position."""
    out = page(activity_detail(spark, location, selection), DETAIL_ORDER, number, size)
    return out.select("row_number", *DETAIL_KEYS, "valor").orderBy("row_number")


def search_activity(
    spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, text: str = "comercio"
) -> DataFrame:
    """Rows of the activity detail whose description contains ``text``, ignoring case."""
    return search_rows(activity_detail(spark, location, selection), ["descripcion_actividad"], text)


def census_by_municipality(
    spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, k: int = 200
) -> DataFrame:
    """Bar chart: sum by municipality name, the 200 largest."""
    agg = aggregate(selected_rows(spark, location, selection), ["nombre_municipio"], "valor", "valor")
    return top_k(agg, [("valor", True), ("nombre_municipio", False)], k)


def census_header(spark: SparkSession, location: str, selection: Mapping[str, Sequence[Any]] | None = None, k: int = 50) -> DataFrame:
    """Header: first selected state, ' -- ', then the selected indicators' short names."""
    rows = selected_rows(spark, location, selection)
    pairs = rows.select("nombre_entidad", "descripcion_corta").distinct()
    first = top_k(pairs, [("nombre_entidad", False), ("descripcion_corta", False)], k)
    order = ["nombre_entidad", "descripcion_corta"]
    collected = first.agg(
        ordered_text(first, order, "nombre_entidad").alias("states"),
        ordered_text(first, order, "descripcion_corta").alias("names"),
    )
    return collected.select(
        F.when(
            F.size("states") > 0,
            F.concat(
                F.coalesce(F.element_at("states", 1), F.lit("")),
                F.lit(" -- "),
                F.array_join("names", ", "),
            ),
        ).alias("header")
    )


def filter_options(
    spark: SparkSession,
    location: str,
    nivel_geografico: Sequence[str] = ("municipio",),
    nombre_entidad: Sequence[str] = ("Jalisco",),
) -> DataFrame:
    """Options of each census filter, child filters narrowed by their parent's selection.

    Computed in one pass over the wide fact, without unpivoting: rows are reduced to distinct
    combinations of the other filters, each with the set of indicators that have a value there.
    """
    p = Pipeline(spark, location)
    keys = ["anio", "nivel_geografico", "nombre_entidad", "nombre_municipio", "nivel_scian", "descripcion_sector"]
    fact = labelled_fact(p, NO_SELECTION, list(CE_INDICATORS)).where(any_not_null(CE_INDICATORS)).withColumn("nivel_scian", level_label("nivel_scian"))
    # Sets of up to 60 indicators as the bits of a number.
    sets = [list(CE_INDICATORS)[i : i + 60] for i in range(0, len(CE_INDICATORS), 60)]
    present = [F.expr("bit_or(" + " + ".join(f"IF({c} IS NULL, 0L, {1 << i}L)" for i, c in enumerate(names)) + ")") for names in sets]
    combinations = fact.groupBy(*keys).agg(*[bits.alias(f"present_{i}") for i, bits in enumerate(present)])

    options = {name: F.col(name) for name in keys}
    if nivel_geografico:
        options["nombre_entidad"] = F.when(F.col("nivel_geografico").isin(list(nivel_geografico)), F.col("nombre_entidad"))
    if nombre_entidad:
        options["nombre_municipio"] = F.when(F.col("nombre_entidad").isin(list(nombre_entidad)), F.col("nombre_municipio"))
    for number, names in enumerate(sets):
        for i, name in enumerate(names):
            options[name] = F.when(F.col(f"present_{number}").bitwiseAND(1 << i) != 0, F.lit(name))
    found = distinct_options(combinations, options)
    # An indicator is offered by its short name, which several may share.
    labelled = lookup(found, p["dim_ce_indicadores"], [("filter_name", "nombre_columna")], [("descripcion_corta", "short_name")])
    is_indicator = ~F.col("filter_name").isin(keys)
    named = labelled.select(
        F.when(is_indicator, "descripcion_corta").otherwise(F.col("filter_name")).alias("filter_name"),
        F.when(is_indicator, F.col("short_name")).otherwise(F.col("option_value")).alias("option_value"),
    )
    return named.where(F.col("option_value").isNotNull()).distinct()


def value_added_by_sector(spark: SparkSession, location: str, year: int = 2024) -> DataFrame:
    """National value added (a111a) per sector for one year, over all strata, largest first."""
    p = Pipeline(spark, location)
    fact = p["fct_censo_economico"].where(
        (F.col("nivel_geografico") == "nacional") & (F.col("nivel_scian") == "sector") & (F.col("anio") == year)
    )
    scian = p["dim_scian"].select(F.col("codigo").alias("__codigo"), "descripcion")
    joined = fact.join(scian, fact["codigo_actividad"] == scian["__codigo"], "inner")
    agg = joined.groupBy("codigo_actividad", "descripcion", "nivel_scian").agg(F.sum("a111a").alias("valor_agregado_total"))
    return agg.orderBy(F.desc_nulls_last("valor_agregado_total"), "codigo_actividad")


def key_indicators(spark: SparkSession, location: str) -> DataFrame:
    """Indicator listing with short name and unit, key indicators first, then by name."""
    dim = Pipeline(spark, location)["dim_ce_indicadores"]
    return dim.select("nombre_columna", "descripcion_corta", "unidad", "es_indicador_clave").orderBy(
        F.desc("es_indicador_clave"), F.asc_nulls_last("nombre_columna")
    )



# Reference SQL (DuckDB) of the charts under the default selection, for the tests.
_KEPT_SQL = """, kept AS (
    SELECT * FROM ce_switchboard WHERE anio IN (2024) AND nivel_geografico IN ('municipio') AND nombre_entidad IN ('Jalisco')
    AND descripcion_corta IN ('Clave de la unidad económica') AND nivel_scian IN ('1. Sector'))
"""
_SUMMARY_SQL = """, summary AS (
    SELECT nivel_scian, descripcion_sector, descripcion_corta, sum(valor) AS valor FROM kept GROUP BY ALL
    ORDER BY valor DESC, nivel_scian, descripcion_sector, descripcion_corta LIMIT 1000)
"""
_DETAIL_SQL = """, detail AS (
    SELECT nivel_scian, descripcion_actividad, descripcion_corta, sum(valor) AS valor FROM kept GROUP BY ALL
    ORDER BY valor DESC, nivel_scian, descripcion_actividad, descripcion_corta LIMIT 1000)
"""
FULL_SWITCHBOARD_SQL = MODELS_SQL + "SELECT * FROM ce_switchboard"
SELECTED_ROWS_SQL = MODELS_SQL + _KEPT_SQL + "SELECT * FROM kept"
CENSUS_TOTAL_SQL = MODELS_SQL + _KEPT_SQL + "SELECT sum(valor) AS total FROM kept"
CENSUS_BY_SECTOR_SQL = (
    MODELS_SQL
    + _KEPT_SQL
    + "SELECT descripcion_sector, sum(valor) AS valor FROM kept GROUP BY ALL ORDER BY valor DESC, descripcion_sector LIMIT 50"
)
SECTOR_SUMMARY_SQL = MODELS_SQL + _KEPT_SQL + _SUMMARY_SQL + "SELECT * FROM summary"
SECTOR_SUMMARY_PAGE_SQL = (
    MODELS_SQL
    + _KEPT_SQL
    + _SUMMARY_SQL
    + """SELECT * FROM (
    SELECT row_number() OVER (ORDER BY valor DESC, nivel_scian, descripcion_sector, descripcion_corta) AS row_number, *
    FROM summary) WHERE row_number BETWEEN 1 AND 100"""
)
ACTIVITY_DETAIL_SQL = MODELS_SQL + _KEPT_SQL + _DETAIL_SQL + "SELECT * FROM detail"
ACTIVITY_DETAIL_PAGE_SQL = (
    MODELS_SQL
    + _KEPT_SQL
    + _DETAIL_SQL
    + """SELECT * FROM (
    SELECT row_number() OVER (ORDER BY valor DESC, nivel_scian, descripcion_actividad, descripcion_corta) AS row_number, *
    FROM detail) WHERE row_number BETWEEN 1 AND 100"""
)
SEARCH_ACTIVITY_SQL = (
    MODELS_SQL + _KEPT_SQL + _DETAIL_SQL + "SELECT * FROM detail WHERE contains(lower(descripcion_actividad), lower('comercio'))"
)
CENSUS_BY_MUNICIPALITY_SQL = (
    MODELS_SQL
    + _KEPT_SQL
    + "SELECT nombre_municipio, sum(valor) AS valor FROM kept GROUP BY ALL ORDER BY valor DESC, nombre_municipio LIMIT 200"
)
CENSUS_HEADER_SQL = (
    MODELS_SQL
    + _KEPT_SQL
    + """, pairs AS (SELECT DISTINCT nombre_entidad, descripcion_corta FROM kept ORDER BY nombre_entidad, descripcion_corta LIMIT 50)
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE
    coalesce(first(nombre_entidad ORDER BY nombre_entidad, descripcion_corta), '') || ' -- '
    || coalesce(string_agg(descripcion_corta, ', ' ORDER BY nombre_entidad, descripcion_corta), '') END AS header
FROM pairs"""
)
FILTER_OPTIONS_SQL = (
    MODELS_SQL
    + """, opts AS (
    SELECT 'anio' AS filter_name, CAST(anio AS VARCHAR) AS option_value FROM ce_switchboard
    UNION SELECT 'nivel_geografico', nivel_geografico FROM ce_switchboard
    UNION SELECT 'nombre_entidad', nombre_entidad FROM ce_switchboard WHERE nivel_geografico IN ('municipio')
    UNION SELECT 'descripcion_corta', descripcion_corta FROM ce_switchboard
    UNION SELECT 'nivel_scian', nivel_scian FROM ce_switchboard
    UNION SELECT 'nombre_municipio', nombre_municipio FROM ce_switchboard WHERE nombre_entidad IN ('Jalisco')
    UNION SELECT 'descripcion_sector', descripcion_sector FROM ce_switchboard)
SELECT * FROM opts WHERE option_value IS NOT NULL"""
)
VALUE_ADDED_BY_SECTOR_SQL = (
    MODELS_SQL
    + """SELECT f.codigo_actividad, d.descripcion, f.nivel_scian, sum(f.a111a) AS valor_agregado_total
FROM fct_censo_economico f JOIN dim_scian d ON d.codigo = f.codigo_actividad
WHERE f.nivel_geografico = 'nacional' AND f.nivel_scian = 'sector' AND f.anio = 2024
GROUP BY ALL ORDER BY valor_agregado_total DESC"""
)
KEY_INDICATORS_SQL = (
    MODELS_SQL
    + "SELECT nombre_columna, descripcion_corta, unidad, es_indicador_clave FROM dim_ce_indicadores ORDER BY es_indicador_clave DESC, nombre_columna"
)
