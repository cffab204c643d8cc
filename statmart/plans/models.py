"""Named models of the production star schema, composed lazily from the raw sources.

``Pipeline(spark, location)`` exposes every staging, intermediate and mart table by its
user-facing name. Nothing runs until an action: staging and intermediate steps fuse into
each mart's Catalyst plan, and each model's DataFrame is built once per pipeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statmart.plans import intermediate as inter
from statmart.plans import marts, staging
from statmart.sources.raw import RawTables

STAGING = (
    "stg_ce__datos",
    "stg_ce__actividades",
    "stg_ce__entidades_municipios",
    "stg_ce__estratos",
    "stg_ce__diccionarios",
    "stg_cp__datos",
    "stg_cp__diccionarios",
    "stg_dof__asignaciones",
)
INTERMEDIATE = ("int_ce__datos", "int_cp__datos_entidad", "int_cp__datos_municipio", "int_dof__asignaciones")
MARTS = (
    "dim_entidades",
    "dim_municipios",
    "dim_estratos",
    "dim_scian",
    "dim_ce_indicadores",
    "dim_cp_indicadores",
    "dim_fondos_federales",
    "fct_censo_economico",
    "fct_censo_poblacion_entidad",
    "fct_censo_poblacion_municipio",
    "fct_asignaciones_federales",
    "fct_dof_asignaciones_mensuales",
)

# Direct inputs of every model (raw sources are not listed).
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "int_ce__datos": ("stg_ce__datos", "stg_ce__actividades"),
    "int_cp__datos_entidad": ("stg_cp__datos",),
    "int_cp__datos_municipio": ("stg_cp__datos",),
    "int_dof__asignaciones": ("stg_dof__asignaciones",),
    "dim_entidades": ("stg_ce__entidades_municipios",),
    "dim_municipios": ("stg_ce__entidades_municipios",),
    "dim_estratos": ("stg_ce__estratos",),
    "dim_scian": ("stg_ce__actividades",),
    "dim_ce_indicadores": ("stg_ce__diccionarios",),
    "dim_cp_indicadores": ("stg_cp__diccionarios",),
    "dim_fondos_federales": ("int_dof__asignaciones",),
    "fct_censo_economico": ("int_ce__datos",),
    "fct_censo_poblacion_entidad": ("int_cp__datos_entidad", "dim_cp_indicadores", "dim_entidades"),
    "fct_censo_poblacion_municipio": ("int_cp__datos_municipio", "dim_cp_indicadores", "dim_entidades", "dim_municipios"),
    "fct_asignaciones_federales": ("int_dof__asignaciones",),
    "fct_dof_asignaciones_mensuales": ("fct_asignaciones_federales", "dim_entidades", "dim_fondos_federales"),
}


def upstream_of(name: str) -> set[str]:
    """Every model the named model reads, directly or not."""
    seen: set[str] = set()
    todo = list(DEPENDS_ON.get(name, ()))
    while todo:
        n = todo.pop()
        if n not in seen:
            seen.add(n)
            todo.extend(DEPENDS_ON.get(n, ()))
    return seen


class Pipeline:
    """Lazily built models over the raw sources at ``location``."""

    def __init__(self, spark: SparkSession, location: str, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw or RawTables(spark, location)
        self._models: dict[str, DataFrame] = {}
        self._overrides: dict[str, DataFrame] = {}
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stg_ce__datos": lambda: staging.stage_economic_census(self.raw["ce_datos"]),
            "stg_ce__actividades": lambda: staging.stage_activity_catalogue(self.raw["ce_catalogos_actividades"]),
            "stg_ce__entidades_municipios": lambda: staging.stage_geography_catalogue(
                self.raw["ce_catalogos_entidades_municipios"]
            ),
            "stg_ce__estratos": lambda: staging.stage_size_strata(self.raw["ce_catalogos_estratos"]),
            "stg_ce__diccionarios": lambda: staging.stage_economic_dictionary(self.raw["ce_diccionarios_datos"]),
            "stg_cp__datos": lambda: staging.stage_population_census(self.raw["cp_datos"]),
            "stg_cp__diccionarios": lambda: staging.stage_population_dictionary(self.raw["cp_diccionarios_datos"]),
            "stg_dof__asignaciones": lambda: staging.stage_allocations(self.raw["dof_asignaciones"]),
            "int_ce__datos": lambda: inter.economic_census_with_hierarchy(self["stg_ce__datos"], self["stg_ce__actividades"]),
            "int_cp__datos_entidad": lambda: inter.population_state_totals(self["stg_cp__datos"]),
            "int_cp__datos_municipio": lambda: inter.population_municipal_totals(self["stg_cp__datos"]),
            "int_dof__asignaciones": lambda: inter.valid_allocations(self["stg_dof__asignaciones"]),
            "dim_entidades": lambda: marts.state_dimension(self["stg_ce__entidades_municipios"]),
            "dim_municipios": lambda: marts.municipality_dimension(self["stg_ce__entidades_municipios"]),
            "dim_estratos": lambda: marts.strata_dimension(self["stg_ce__estratos"]),
            "dim_scian": lambda: marts.industry_dimension(self["stg_ce__actividades"]),
            "dim_ce_indicadores": lambda: marts.economic_indicator_dimension(self["stg_ce__diccionarios"]),
            "dim_cp_indicadores": lambda: marts.population_indicator_dimension(self["stg_cp__diccionarios"]),
            "dim_fondos_federales": lambda: marts.fund_dimension(self["int_dof__asignaciones"]),
            "fct_censo_economico": lambda: self["int_ce__datos"],
            "fct_censo_poblacion_entidad": lambda: marts.population_state_fact(
                self["int_cp__datos_entidad"], self.population_indicators, self["dim_entidades"], self["dim_cp_indicadores"]
            ),
            "fct_censo_poblacion_municipio": lambda: marts.population_municipal_fact(
                self["int_cp__datos_municipio"],
                self.population_indicators,
                self["dim_entidades"],
                self["dim_municipios"],
                self["dim_cp_indicadores"],
            ),
            "fct_asignaciones_federales": lambda: marts.annual_allocation_fact(self["int_dof__asignaciones"]),
            "fct_dof_asignaciones_mensuales": lambda: marts.monthly_allocation_fact(
                self["fct_asignaciones_federales"], self["dim_entidades"]
            ),
        }

    def economic_fact(self, indicators) -> DataFrame:
        """The census fact with only some indicator columns (cheaper plans for charts)."""
        if "fct_censo_economico" in self._overrides or "int_ce__datos" in self._overrides:
            return self["fct_censo_economico"]
        staged = staging.stage_economic_census(self.raw["ce_datos"], indicators)
        return inter.economic_census_with_hierarchy(staged, self["stg_ce__actividades"], indicators)

    @property
    def population_indicators(self) -> list[str]:
        return staging.population_indicators(self.raw["cp_datos"])

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._models:
            if name not in self._builders:
                raise KeyError(f"unknown model {name!r}")
            self._models[name] = self._builders[name]()
        return self._models[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Read ``name`` from ``df`` from now on (a stored copy of the model, for example)."""
        self._overrides[name] = df
        self._models.clear()

    @staticmethod
    def names() -> tuple[str, ...]:
        return STAGING + INTERMEDIATE + MARTS


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the same models, over the raw tables registered as
# views under their own names. It states each model independently of the Spark code and
# serves as the oracle in the tests; query modules append their final SELECT to it.
# ---------------------------------------------------------------------------------------


def _sql_list(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def sql_surrogate_key(*cols: str) -> str:
    """md5 of the columns as text, NULL as the placeholder, joined with '-'."""
    from statmart.domain import SURROGATE_KEY_NULL

    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{SURROGATE_KEY_NULL}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _sql_normalized(col: str) -> str:
    from statmart.domain import ACCENT_FOLDS

    expr = f"regexp_replace(lower(regexp_replace(trim({col}), '[ \\t\\n\\f\\r]+', ' ', 'g')), '^\\*+[ \\t\\n\\f\\r]*', '')"
    for accented, plain in ACCENT_FOLDS:
        expr = f"regexp_replace({expr}, '{accented}', '{plain}')"  # no 'g': first occurrence only
    return expr


def _sql_sector(col: str) -> str:
    from statmart.domain import SCIAN_COMPOSITE_SECTORS

    whens = " ".join(f"WHEN left({col}, 2) IN ({_sql_list(m)}) THEN '{label}'" for m, label in SCIAN_COMPOSITE_SECTORS)
    return f"CASE {whens} ELSE left({col}, 2) END"


def _models_sql() -> str:
    from statmart.domain import (
        BRANCH_LABELS,
        CE_DICTIONARY_EXCLUDED,
        CE_INDICATORS,
        CE_KEY_INDICATORS,
        CP_DICTIONARY_EXCLUDED,
        MONTHS,
        SCIAN_LEVEL_LABELS,
        STATE_ALIASES,
    )

    aliases = ", ".join(f"('{n}', '{c}')" for n, c in STATE_ALIASES)
    months = ", ".join(MONTHS)
    month_numbers = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTHS, start=1))
    branch = " ".join(f"WHEN {n} THEN '{label}'" for n, label in BRANCH_LABELS)
    ce_inds = ", ".join(CE_INDICATORS)
    labels = " ".join(f"WHEN '{n}' THEN '{label}'" for n, label in SCIAN_LEVEL_LABELS)
    cp_keys = "id, anio, entidad, mun, loc, ageb, mza, nom_ent, nom_mun, nom_loc, cvegeo"
    return f"""
WITH
state_aliases(nombre_normalizado, cve_ent) AS (VALUES {aliases}),
allocations_normalized AS (
    SELECT *, {_sql_normalized('entidad')} AS entidad_normalizada FROM dof_asignaciones
),
stg_dof__asignaciones AS (
    SELECT n.id AS id_fuente, n.anio, n.ramo, n.anexo, trim(n.fondo) AS fondo, trim(n.entidad) AS entidad_original,
           n.entidad_normalizada, a.cve_ent, n.es_total, n.es_consolidado, n.anual, {", ".join("n." + m for m in MONTHS)},
           trim(n.url_fuente) AS url_fuente, trim(n.fecha_publicacion) AS fecha_publicacion
    FROM allocations_normalized n LEFT JOIN state_aliases a ON a.nombre_normalizado = n.entidad_normalizada
),
int_dof__asignaciones AS (
    SELECT {sql_surrogate_key('anio', 'ramo', 'anexo', 'fondo', 'cve_ent')} AS asignacion_sk, *
    FROM stg_dof__asignaciones
    WHERE cve_ent IS NOT NULL AND es_total = false AND es_consolidado = false
),
stg_ce__entidades_municipios AS (
    SELECT trim(cvegeo) AS cvegeo, trim(cve_ent) AS cve_ent, trim(nombre_entidad) AS nombre_entidad,
           trim(cve_mun) AS cve_mun, trim(nombre_municipio) AS nombre_municipio
    FROM ce_catalogos_entidades_municipios
),
dim_entidades AS (SELECT DISTINCT cve_ent, nombre_entidad FROM stg_ce__entidades_municipios),
dim_municipios AS (SELECT cvegeo, cve_ent, cve_mun, nombre_entidad, nombre_municipio FROM stg_ce__entidades_municipios),
stg_ce__estratos AS (SELECT trim(id_estrato) AS id_estrato, trim(descripcion) AS descripcion FROM ce_catalogos_estratos),
dim_estratos AS (SELECT * FROM stg_ce__estratos),
dim_fondos_federales AS (
    SELECT ramo, anexo, fondo, CASE ramo {branch} ELSE 'Otro (ramo ' || CAST(ramo AS VARCHAR) || ')' END AS tipo_ramo
    FROM (SELECT DISTINCT ramo, anexo, fondo FROM int_dof__asignaciones WHERE ramo IS NOT NULL)
),
fct_asignaciones_federales AS (
    SELECT asignacion_sk, anio, cve_ent, ramo, anexo, fondo, anual, {months} FROM int_dof__asignaciones
),
allocations_by_month AS (
    UNPIVOT (SELECT anio, cve_ent, ramo, anexo, fondo, {months} FROM fct_asignaciones_federales)
    ON {months} INTO NAME mes_nombre VALUE monto
),
fct_dof_asignaciones_mensuales AS (
    SELECT m.anio, m.cve_ent, e.nombre_entidad, m.ramo, m.anexo, m.fondo, f.tipo_ramo, m.mes_nombre,
           CASE m.mes_nombre {month_numbers} END AS mes_numero, m.monto
    FROM allocations_by_month m
    LEFT JOIN dim_entidades e ON e.cve_ent = m.cve_ent
    LEFT JOIN dim_fondos_federales f ON f.ramo = m.ramo AND f.anexo = m.anexo AND f.fondo = m.fondo
),
stg_ce__actividades AS (
    SELECT trim(codigo) AS codigo, trim(descripcion) AS descripcion, trim(clasificador) AS clasificador
    FROM ce_catalogos_actividades
),
scian_nodes AS (
    SELECT codigo, descripcion, lower(clasificador) AS nivel, {_sql_sector('codigo')} AS codigo_sector FROM stg_ce__actividades
),
dim_scian AS (
    SELECT n.codigo, n.descripcion, n.nivel,
           CASE n.nivel WHEN 'subsector' THEN n.codigo_sector WHEN 'rama' THEN left(n.codigo, 3)
                        WHEN 'subrama' THEN left(n.codigo, 4) WHEN 'clase' THEN left(n.codigo, 5) END AS codigo_padre,
           n.codigo_sector, s.descripcion AS descripcion_sector
    FROM scian_nodes n LEFT JOIN scian_nodes s ON s.codigo = n.codigo_sector AND s.nivel = 'sector'
),
stg_ce__datos AS (
    SELECT id AS id_fuente, anio,
           nullif(trim(entidad), '') AS cve_ent, nullif(trim(municipio), '') AS cve_mun,
           nullif(trim(codigo), '') AS codigo_actividad, nullif(trim(id_estrato), '') AS id_estrato,
           nullif(trim(sector), '') AS sector, nullif(trim(subsector), '') AS subsector, nullif(trim(rama), '') AS rama,
           nullif(trim(subrama), '') AS subrama, nullif(trim(clase), '') AS clase, nullif(trim(cvegeo), '') AS cvegeo,
           CASE WHEN trim(entidad) = '' AND trim(municipio) = '' THEN 'nacional'
                WHEN trim(entidad) <> '' AND trim(municipio) = '' THEN 'entidad'
                WHEN trim(entidad) <> '' AND trim(municipio) <> '' THEN 'municipio' END AS nivel_geografico,
           {ce_inds}
    FROM ce_datos
),
int_ce__datos AS (
    SELECT {sql_surrogate_key('f.anio', 'f.nivel_geografico', 'f.cve_ent', 'f.cve_mun', 'f.codigo_actividad', 'f.id_estrato')} AS censo_economico_sk,
           f.anio, f.nivel_geografico, f.cve_ent, f.cve_mun, f.codigo_actividad, f.id_estrato, c.nivel_scian,
           {_sql_sector('f.codigo_actividad')} AS codigo_sector,
           CASE WHEN c.nivel_scian IN ('subsector', 'rama', 'subrama', 'clase') THEN left(f.codigo_actividad, 3) END AS codigo_subsector,
           CASE WHEN c.nivel_scian IN ('rama', 'subrama', 'clase') THEN left(f.codigo_actividad, 4) END AS codigo_rama,
           CASE WHEN c.nivel_scian IN ('subrama', 'clase') THEN left(f.codigo_actividad, 5) END AS codigo_subrama,
           {", ".join("f." + c for c in CE_INDICATORS)}
    FROM stg_ce__datos f JOIN (SELECT codigo, lower(clasificador) AS nivel_scian FROM stg_ce__actividades) c
      ON c.codigo = f.codigo_actividad
),
fct_censo_economico AS (SELECT * FROM int_ce__datos),
stg_ce__diccionarios AS (
    SELECT anio, lower(trim(nombre_columna)) AS nombre_columna, trim(descripcion) AS descripcion, trim(tipo_dato) AS tipo_dato,
           trim(longitud) AS longitud, trim(codigos_validos) AS codigos_validos
    FROM ce_diccionarios_datos
    WHERE lower(trim(nombre_columna)) NOT IN ({_sql_list(CE_DICTIONARY_EXCLUDED)})
      AND NOT starts_with(lower(trim(nombre_columna)), 'e')
),
dim_ce_indicadores AS (
    SELECT nombre_columna, descripcion,
           trim(regexp_extract(descripcion, '^([^(:]+)', 1)) AS descripcion_corta,
           nullif(trim(regexp_extract(descripcion, '\\(([^)]+)\\)', 1)), '') AS unidad,
           tipo_dato, anio AS anio_descripcion,
           coalesce(nombre_columna IN ({_sql_list(CE_KEY_INDICATORS)}), false) AS es_indicador_clave
    FROM stg_ce__diccionarios
    QUALIFY row_number() OVER (PARTITION BY nombre_columna ORDER BY anio DESC, descripcion, tipo_dato) = 1
),
ce_long AS (
    UNPIVOT (SELECT anio, nivel_geografico, cve_ent, cve_mun, codigo_actividad, nivel_scian, codigo_sector, {ce_inds}
             FROM fct_censo_economico)
    ON {ce_inds} INTO NAME indicador VALUE valor
),
ce_switchboard AS (
    SELECT l.anio, l.nivel_geografico, l.cve_ent, e.nombre_entidad, l.cve_mun, m.nombre_municipio, l.codigo_actividad,
           a.descripcion AS descripcion_actividad, CASE l.nivel_scian {labels} END AS nivel_scian, l.codigo_sector,
           s.descripcion AS descripcion_sector, i.descripcion_corta, i.unidad AS unidad_indicador, l.indicador, l.valor
    FROM ce_long l
    LEFT JOIN dim_entidades e ON e.cve_ent = l.cve_ent
    LEFT JOIN dim_municipios m ON m.cvegeo = l.cve_ent || l.cve_mun
    LEFT JOIN dim_scian a ON a.codigo = l.codigo_actividad
    LEFT JOIN dim_scian s ON s.codigo = l.codigo_sector AND s.nivel = 'sector'
    LEFT JOIN dim_ce_indicadores i ON i.nombre_columna = l.indicador
),
stg_cp__datos AS (
    SELECT id AS id_fuente, anio, trim(entidad) AS cve_ent, trim(mun) AS cve_mun, trim(loc) AS cve_loc,
           trim(ageb) AS cve_ageb, trim(mza) AS cve_mza, trim(nom_ent) AS nombre_entidad, trim(nom_mun) AS nombre_municipio,
           trim(nom_loc) AS nombre_localidad, trim(cvegeo) AS cvegeo,
           CASE WHEN trim(entidad) = '00' THEN 'nacional'
                WHEN trim(mun) = '000' AND trim(loc) = '0000' THEN 'entidad'
                WHEN trim(loc) = '0000' AND trim(ageb) = '0000' AND trim(mza) = '000' THEN 'municipio'
                WHEN trim(ageb) = '0000' AND trim(mza) = '000' THEN 'localidad'
                WHEN trim(mza) = '000' THEN 'ageb'
                ELSE 'manzana' END AS nivel_geografico,
           COLUMNS(* EXCLUDE ({cp_keys}))
    FROM cp_datos
),
int_cp__datos_entidad AS (
    SELECT {sql_surrogate_key('anio', 'cve_ent')} AS censo_poblacion_ent_sk, * FROM stg_cp__datos WHERE nivel_geografico = 'entidad'
),
int_cp__datos_municipio AS (
    SELECT {sql_surrogate_key('anio', 'cve_ent', 'cve_mun')} AS censo_poblacion_mun_sk, * FROM stg_cp__datos
    WHERE nivel_geografico = 'municipio'
),
stg_cp__diccionarios AS (
    SELECT anio, lower(trim(nombre_columna)) AS nombre_columna, trim(descripcion) AS descripcion, trim(tipo_dato) AS tipo_dato,
           trim(longitud) AS longitud, trim(codigos_validos) AS codigos_validos
    FROM cp_diccionarios_datos
    WHERE lower(trim(nombre_columna)) NOT IN ({_sql_list(CP_DICTIONARY_EXCLUDED)})
),
dim_cp_indicadores AS (
    SELECT nombre_columna, descripcion, tipo_dato, anio AS anio_descripcion FROM stg_cp__diccionarios
    QUALIFY row_number() OVER (PARTITION BY nombre_columna ORDER BY anio DESC, descripcion, tipo_dato) = 1
),
cp_state_long AS (
    UNPIVOT (SELECT * EXCLUDE (censo_poblacion_ent_sk, id_fuente, cve_mun, cve_loc, cve_ageb, cve_mza, nombre_entidad,
                                nombre_municipio, nombre_localidad, cvegeo, nivel_geografico)
             FROM int_cp__datos_entidad)
    ON COLUMNS(* EXCLUDE (anio, cve_ent)) INTO NAME indicador VALUE valor
),
fct_censo_poblacion_entidad AS (
    SELECT l.anio, l.cve_ent, e.nombre_entidad, lower(l.indicador) AS indicador, d.descripcion, l.valor
    FROM cp_state_long l
    LEFT JOIN dim_entidades e ON e.cve_ent = l.cve_ent
    LEFT JOIN dim_cp_indicadores d ON d.nombre_columna = lower(l.indicador)
),
cp_municipal_long AS (
    UNPIVOT (SELECT * EXCLUDE (censo_poblacion_mun_sk, id_fuente, cve_loc, cve_ageb, cve_mza, nombre_entidad,
                                nombre_municipio, nombre_localidad, cvegeo, nivel_geografico)
             FROM int_cp__datos_municipio)
    ON COLUMNS(* EXCLUDE (anio, cve_ent, cve_mun)) INTO NAME indicador VALUE valor
),
fct_censo_poblacion_municipio AS (
    SELECT l.anio, l.cve_ent, e.nombre_entidad, l.cve_mun, m.nombre_municipio, l.cve_ent || l.cve_mun AS cvegeo_municipio,
           lower(l.indicador) AS indicador, d.descripcion, l.valor
    FROM cp_municipal_long l
    LEFT JOIN dim_entidades e ON e.cve_ent = l.cve_ent
    LEFT JOIN dim_municipios m ON m.cvegeo = l.cve_ent || l.cve_mun
    LEFT JOIN dim_cp_indicadores d ON d.nombre_columna = lower(l.indicador)
)
"""


MODELS_SQL = _models_sql()
