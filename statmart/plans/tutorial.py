"""The reduced (tutorial) star schema: the same model functions with other settings.

Ten census indicators, five state aliases, an industry tree with parents down to rama
and only the 31-33 composite sector, a five-column census key without the stratum, and
key indicators taken from the ``indicadores_clave`` seed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.domain import (
    MONTHS,
    TUTORIAL_CE_INDICATORS as TUTORIAL_INDICATORS,
    TUTORIAL_COMPOSITE_SECTORS,
    TUTORIAL_DICTIONARY_EXCLUDED,
    TUTORIAL_STATE_ALIASES,
)
from statmart.functions.codes import month_number
from statmart.operators.lookups import lookup
from statmart.operators.reshape import unpivot_columns
from statmart.operators.selection import drop_flagged
from statmart.plans import intermediate, marts, staging
from statmart.plans.build import BUILD_RESULT_SCHEMA
from statmart.plans.models import MODELS_SQL, Pipeline, sql_surrogate_key
from statmart.session import shared_dir
from statmart.sources.raw import RawTables
from statmart.sources.store import TableStore

TUTORIAL_CE_KEY = ("anio", "nivel_geografico", "cve_ent", "cve_mun", "codigo_actividad")


def tutorial_census(spark: SparkSession, location: str) -> DataFrame:
    """Intermediate census with ten indicators, hierarchy down to rama, key without stratum."""
    p = Pipeline(spark, location)
    staged = staging.stage_economic_census(p.raw["ce_datos"], TUTORIAL_INDICATORS).select(
        "id_fuente", "anio", "cve_ent", "cve_mun", "codigo_actividad", "nivel_geografico", *TUTORIAL_INDICATORS
    )
    return intermediate.economic_census_with_hierarchy(
        staged,
        p["stg_ce__actividades"],
        indicators=TUTORIAL_INDICATORS,
        key_columns=TUTORIAL_CE_KEY,
        with_subrama=False,
        with_stratum=False,
    )


def tutorial_industry_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Industry dimension with parents down to rama and only the 31-33 composite sector."""
    p = Pipeline(spark, location)
    return marts.industry_dimension(p["stg_ce__actividades"], TUTORIAL_COMPOSITE_SECTORS, (("rama", 3),))


def tutorial_staged_budget(spark: SparkSession, location: str) -> DataFrame:
    """Allocations staged with the five tutorial aliases and without URL or date."""
    raw = RawTables(spark, location)["dof_asignaciones"]
    return staging.stage_allocations(raw, TUTORIAL_STATE_ALIASES, keep_source_columns=False)


def tutorial_valid_budget(spark: SparkSession, location: str) -> DataFrame:
    return intermediate.valid_allocations(tutorial_staged_budget(spark, location), key_name="presupuesto_sk")


def tutorial_monthly_budget(spark: SparkSession, location: str) -> DataFrame:
    """Valid tutorial allocations by month with state names, without fund labels."""
    p = Pipeline(spark, location)
    valid = drop_flagged(tutorial_staged_budget(spark, location), "cve_ent", ("es_total", "es_consolidado"))
    named = lookup(valid, p["dim_entidades"], [("cve_ent", "cve_ent")], [("nombre_entidad", "nombre_entidad")])
    ids = ["anio", "cve_ent", "nombre_entidad", "ramo", "anexo", "fondo"]
    long = unpivot_columns(named, ids, MONTHS, "mes_nombre", "monto")
    return long.select(*ids, "mes_nombre", month_number("mes_nombre").cast("int").alias("mes_numero"), "monto")


def tutorial_indicator_dimension(spark: SparkSession, location: str, seed: DataFrame | None = None) -> DataFrame:
    """Indicator dimension over the raw dictionary, key indicators from ``seed`` or else from the stored table.

    The raw names are filtered case-sensitively and untrimmed, lower-cased with their
    padding, and the short name stops at '(' only.
    """
    raw = RawTables(spark, location)
    dictionary = raw["ce_diccionarios_datos"]
    entries = dictionary.where(
        F.col("nombre_columna").isNotNull() & ~F.col("nombre_columna").isin(list(TUTORIAL_DICTIONARY_EXCLUDED))
    ).select(F.lower("nombre_columna").alias("nombre_columna"), "descripcion", "tipo_dato", "anio")
    seed = raw["indicadores_clave"] if seed is None else seed
    keys = seed.where(F.col("es_clave")).select("nombre_columna")
    return marts.economic_indicator_dimension(entries, keys, short_name_stops="(")


TUTORIAL_MARTS = ("dim_entidades", "dim_actividades_economicas", "dim_ce_indicadores", "fct_censo_economico", "fct_presupuesto_mensual")


def tutorial_models(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The eleven tutorial models by name (views and tables)."""
    p = Pipeline(spark, location)
    census = tutorial_census(spark, location)
    staged_ce = staging.stage_economic_census(p.raw["ce_datos"], TUTORIAL_INDICATORS).select(
        "id_fuente", "anio", "cve_ent", "cve_mun", "codigo_actividad", "nivel_geografico", *TUTORIAL_INDICATORS
    )
    return {
        "stg_ce__datos": staged_ce,
        "stg_ce__actividades": p["stg_ce__actividades"],
        "stg_ce__entidades_municipios": p["stg_ce__entidades_municipios"],
        "stg_dof__presupuesto": tutorial_staged_budget(spark, location),
        "int_ce__datos": census,
        "int_dof__presupuesto": tutorial_valid_budget(spark, location),
        "dim_entidades": p["dim_entidades"],
        "dim_actividades_economicas": tutorial_industry_dimension(spark, location),
        "dim_ce_indicadores": tutorial_indicator_dimension(spark, location),
        "fct_censo_economico": census,
        "fct_presupuesto_mensual": tutorial_monthly_budget(spark, location).orderBy("anio", "cve_ent", "ramo", "mes_numero"),
    }


def build_tutorial_marts(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Store the five tutorial marts, publish the six views; row count of every model."""
    models = tutorial_models(spark, location)
    store = TableStore(spark, root or f"{shared_dir(spark)}/statmart/tutorial")
    build_id = "tutorial"
    counts = []
    for name, df in models.items():
        if name in TUTORIAL_MARTS:
            counts.append((name, store.write(df, name, build_id, layer="mart")))
        else:
            df.createOrReplaceTempView(f"tutorial_{name}")
            counts.append((name, None))
    views = [n for n, c in counts if c is None]
    view_counts = {}
    if views:
        parts = [spark.sql(f"SELECT '{n}' AS n, COUNT(*) AS c FROM tutorial_{n}") for n in views]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        view_counts = {r.n: r.c for r in out.collect()}
    rows = [(n, c if c is not None else view_counts[n]) for n, c in counts]
    return spark.createDataFrame(rows, BUILD_RESULT_SCHEMA)


# Reference SQL (DuckDB) of the tutorial models, for the tests.
def _tutorial_sql() -> dict[str, str]:
    from statmart.domain import MONTHS as _MONTHS

    aliases = ", ".join(f"('{n}', '{c}')" for n, c in TUTORIAL_STATE_ALIASES)
    months = ", ".join(_MONTHS)
    month_numbers = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(_MONTHS, start=1))
    excluded = ", ".join(f"'{n}'" for n in TUTORIAL_DICTIONARY_EXCLUDED)
    inds = ", ".join("f." + c for c in TUTORIAL_INDICATORS)
    staged = f""", tutorial_aliases(nombre_normalizado, cve_ent) AS (VALUES {aliases}),
tutorial_stg AS (
    SELECT n.id AS id_fuente, n.anio, n.ramo, n.anexo, trim(n.fondo) AS fondo, trim(n.entidad) AS entidad_original,
           n.entidad_normalizada, a.cve_ent, n.es_total, n.es_consolidado, n.anual, {", ".join("n." + m for m in _MONTHS)}
    FROM allocations_normalized n LEFT JOIN tutorial_aliases a ON a.nombre_normalizado = n.entidad_normalizada
)
"""
    return {
        "census": MODELS_SQL
        + f""", tutorial_int AS (
    SELECT {sql_surrogate_key('f.anio', 'f.nivel_geografico', 'f.cve_ent', 'f.cve_mun', 'f.codigo_actividad')} AS censo_economico_sk,
           f.anio, f.nivel_geografico, f.cve_ent, f.cve_mun, f.codigo_actividad, c.nivel_scian,
           CASE WHEN left(f.codigo_actividad, 2) IN ('31', '32', '33') THEN '31-33'
                WHEN left(f.codigo_actividad, 2) IN ('48', '49') THEN '48-49' ELSE left(f.codigo_actividad, 2) END AS codigo_sector,
           CASE WHEN c.nivel_scian IN ('subsector', 'rama', 'subrama', 'clase') THEN left(f.codigo_actividad, 3) END AS codigo_subsector,
           CASE WHEN c.nivel_scian IN ('rama', 'subrama', 'clase') THEN left(f.codigo_actividad, 4) END AS codigo_rama,
           {inds}
    FROM stg_ce__datos f JOIN (SELECT codigo, lower(clasificador) AS nivel_scian FROM stg_ce__actividades) c
      ON c.codigo = f.codigo_actividad)
SELECT * FROM tutorial_int""",
        "industry": MODELS_SQL
        + """, tutorial_nodes AS (
    SELECT codigo, descripcion, lower(clasificador) AS nivel,
           CASE WHEN left(codigo, 2) IN ('31', '32', '33') THEN '31-33' ELSE left(codigo, 2) END AS codigo_sector
    FROM stg_ce__actividades)
SELECT n.codigo, n.descripcion, n.nivel,
       CASE n.nivel WHEN 'subsector' THEN n.codigo_sector WHEN 'rama' THEN left(n.codigo, 3) END AS codigo_padre,
       n.codigo_sector, s.descripcion AS descripcion_sector
FROM tutorial_nodes n LEFT JOIN tutorial_nodes s ON s.codigo = n.codigo_sector AND s.nivel = 'sector'""",
        "staged": MODELS_SQL + staged + "SELECT * FROM tutorial_stg",
        "monthly": MODELS_SQL
        + staged
        + f""", tutorial_long AS (
    UNPIVOT (SELECT anio, cve_ent, ramo, anexo, fondo, {months} FROM tutorial_stg
             WHERE cve_ent IS NOT NULL AND es_total = false AND es_consolidado = false)
    ON {months} INTO NAME mes_nombre VALUE monto)
SELECT l.anio, l.cve_ent, e.nombre_entidad, l.ramo, l.anexo, l.fondo, l.mes_nombre,
       CASE l.mes_nombre {month_numbers} END AS mes_numero, l.monto
FROM tutorial_long l LEFT JOIN dim_entidades e ON e.cve_ent = l.cve_ent""",
        "indicators": f"""WITH tutorial_dictionary AS (
    SELECT lower(nombre_columna) AS nombre_columna, descripcion, tipo_dato, anio FROM ce_diccionarios_datos
    WHERE nombre_columna IS NOT NULL AND nombre_columna NOT IN ({excluded}))
SELECT nombre_columna, descripcion, trim(regexp_extract(descripcion, '^([^(]+)', 1)) AS descripcion_corta,
       nullif(trim(regexp_extract(descripcion, '\\(([^)]+)\\)', 1)), '') AS unidad, tipo_dato, anio AS anio_descripcion,
       coalesce(nombre_columna IN (SELECT nombre_columna FROM indicadores_clave WHERE es_clave AND nombre_columna IS NOT NULL), false)
           AS es_indicador_clave
FROM tutorial_dictionary
QUALIFY row_number() OVER (PARTITION BY nombre_columna ORDER BY anio DESC, descripcion, tipo_dato) = 1""",
    }


_SQL = _tutorial_sql()
TUTORIAL_CENSUS_SQL = _SQL["census"]
TUTORIAL_INDUSTRY_DIMENSION_SQL = _SQL["industry"]
TUTORIAL_STAGED_BUDGET_SQL = _SQL["staged"]
TUTORIAL_MONTHLY_BUDGET_SQL = _SQL["monthly"]
TUTORIAL_INDICATOR_DIMENSION_SQL = _SQL["indicators"]
