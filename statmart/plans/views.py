"""Staging and intermediate models as SQL views that read the current raw files at each query.

A view made from a DataFrame keeps the list of files that it was made with. These views are SQL
text instead, which Spark resolves anew whenever a query names them: rows of a file that arrived
after publishing are seen, and nothing is stored. They hold the same rows as the models of
:class:`statmart.plans.models.Pipeline`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from statmart.domain import (
    ACCENT_FOLDS,
    CE_DICTIONARY_EXCLUDED,
    CE_DICTIONARY_EXCLUDED_PREFIX,
    CE_INDICATORS,
    CP_DICTIONARY_EXCLUDED,
    CP_INDICATORS,
    MONTHS,
    SCIAN_COMPOSITE_SECTORS,
    STATE_ALIASES,
    SURROGATE_KEY_NULL,
)
from statmart.functions.text import ASCII_WHITESPACE, UNICODE_SPACES
from statmart.plans.models import INTERMEDIATE, STAGING
from statmart.sources.raw import quoted, source_path
from statmart.sources.schemas import RAW_SCHEMAS
from statmart.sources.store import sql_text


def _raw(location: str, name: str) -> str:
    """A raw table with its declared columns; one that is missing fails the query by name."""
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMAS[name].fields)
    return f"(SELECT {columns} FROM parquet.{quoted(source_path(location, name))})"


def _trim(column: str) -> str:
    return f"btrim({column}, {sql_text(UNICODE_SPACES)})"


def _trimmed(*columns: str) -> str:
    """Trimmed columns under their own names, or as ``source new_name``."""
    pairs = [(c.split() * 2)[:2] for c in columns]
    return ", ".join(f"{_trim(source)} AS {name}" for source, name in pairs)


def _texts(values: Iterable[str]) -> str:
    return ", ".join(map(sql_text, values))


def _key(*columns: str) -> str:
    return f"md5(concat_ws('-', {', '.join(f'coalesce(CAST({c} AS STRING), {sql_text(SURROGATE_KEY_NULL)})' for c in columns)}))"


def _normalized(column: str) -> str:
    text = f"lower(regexp_replace({_trim(column)}, {sql_text(ASCII_WHITESPACE + '+')}, ' '))"
    text = f"regexp_replace({text}, {sql_text('^[*]+' + ASCII_WHITESPACE + '*')}, '')"
    for accented, plain in ACCENT_FOLDS:
        text = f"regexp_replace({text}, '(?s)^(.*?){accented}', '$1{plain}')"  # the first one only
    return text


def _dictionary(table: str, excluded: Sequence[str], prefix: str = "") -> str:
    entries = f"SELECT anio, lower({_trim('nombre_columna')}) AS nombre_columna, {_trimmed('descripcion', 'tipo_dato', 'longitud', 'codigos_validos')} FROM {table}"
    also = f" AND NOT startswith(nombre_columna, '{prefix}')" if prefix else ""
    return f"SELECT * FROM ({entries}) WHERE nombre_columna NOT IN ({_texts(excluded)}){also}"


def view_texts(location: str) -> dict[str, str]:
    """The query behind each view, staging first; intermediate views read the staging views by name."""
    entity, municipality = _trim("entidad"), _trim("municipio")
    blank = lambda source, name: f"nullif({_trim(source)}, '') AS {name}"
    ce_codes = ("entidad cve_ent", "municipio cve_mun", "codigo codigo_actividad", "id_estrato", "sector", "subsector", "rama", "subrama", "clase", "cvegeo")
    cp_codes = ("entidad cve_ent", "mun cve_mun", "loc cve_loc", "ageb cve_ageb", "mza cve_mza", "nom_ent nombre_entidad", "nom_mun nombre_municipio", "nom_loc nombre_localidad", "cvegeo")
    sectors = " ".join(f"WHEN left(codigo_actividad, 2) IN ({_texts(members)}) THEN '{label}'" for members, label in SCIAN_COMPOSITE_SECTORS)
    aliases = ", ".join(f"({sql_text(name)}, '{code}')" for name, code in STATE_ALIASES)
    totals = lambda key, level, columns: f"SELECT {_key(*columns)} AS {key}, * FROM stg_cp__datos WHERE nivel_geografico = '{level}'"
    return {
        "stg_ce__datos": f"""
            SELECT id AS id_fuente, anio, {", ".join(blank(*(c.split() * 2)[:2]) for c in ce_codes)},
                   CASE WHEN {entity} = '' AND {municipality} = '' THEN 'nacional'
                        WHEN {entity} <> '' AND {municipality} = '' THEN 'entidad'
                        WHEN {entity} <> '' AND {municipality} <> '' THEN 'municipio' END AS nivel_geografico,
                   {", ".join(CE_INDICATORS)}
            FROM {_raw(location, "ce_datos")}""",
        "stg_ce__actividades": f"SELECT {_trimmed('codigo', 'descripcion', 'clasificador')} FROM {_raw(location, 'ce_catalogos_actividades')}",
        "stg_ce__entidades_municipios": f"""
            SELECT {_trimmed("cvegeo", "cve_ent", "nombre_entidad", "cve_mun", "nombre_municipio")}
            FROM {_raw(location, "ce_catalogos_entidades_municipios")}""",
        "stg_ce__estratos": f"SELECT {_trimmed('id_estrato', 'descripcion')} FROM {_raw(location, 'ce_catalogos_estratos')}",
        "stg_ce__diccionarios": _dictionary(_raw(location, "ce_diccionarios_datos"), CE_DICTIONARY_EXCLUDED, CE_DICTIONARY_EXCLUDED_PREFIX),
        "stg_cp__datos": f"""
            SELECT id_fuente, anio, {", ".join(c.split()[-1] for c in cp_codes)},
                   CASE WHEN cve_ent = '00' THEN 'nacional'
                        WHEN cve_mun = '000' AND cve_loc = '0000' THEN 'entidad'
                        WHEN cve_loc = '0000' AND cve_ageb = '0000' AND cve_mza = '000' THEN 'municipio'
                        WHEN cve_ageb = '0000' AND cve_mza = '000' THEN 'localidad'
                        WHEN cve_mza = '000' THEN 'ageb'
                        ELSE 'manzana' END AS nivel_geografico,
                   {", ".join(CP_INDICATORS)}
            FROM (SELECT id AS id_fuente, anio, {_trimmed(*cp_codes)}, {", ".join(CP_INDICATORS)} FROM {_raw(location, "cp_datos")})""",
        "stg_cp__diccionarios": _dictionary(_raw(location, "cp_diccionarios_datos"), CP_DICTIONARY_EXCLUDED),
        "stg_dof__asignaciones": f"""
            SELECT id_fuente, anio, ramo, anexo, fondo, entidad_original, entidad_normalizada, cve_ent, es_total, es_consolidado, anual,
                   {", ".join(MONTHS)}, url_fuente, fecha_publicacion
            FROM (SELECT id AS id_fuente, anio, ramo, anexo, {_trimmed("fondo", "entidad entidad_original")}, {_normalized("entidad")} AS entidad_normalizada,
                         es_total, es_consolidado, anual, {", ".join(MONTHS)}, {_trimmed("url_fuente", "fecha_publicacion")}
                  FROM {_raw(location, "dof_asignaciones")})
            LEFT JOIN (VALUES {aliases}) AS aliases(alias, cve_ent) ON alias = entidad_normalizada""",
        "int_ce__datos": f"""
            SELECT {_key("anio", "nivel_geografico", "cve_ent", "cve_mun", "codigo_actividad", "id_estrato")} AS censo_economico_sk,
                   anio, nivel_geografico, cve_ent, cve_mun, codigo_actividad, id_estrato, nivel_scian,
                   CASE {sectors} ELSE left(codigo_actividad, 2) END AS codigo_sector,
                   CASE WHEN nivel_scian IN ('subsector', 'rama', 'subrama', 'clase') THEN left(codigo_actividad, 3) END AS codigo_subsector,
                   CASE WHEN nivel_scian IN ('rama', 'subrama', 'clase') THEN left(codigo_actividad, 4) END AS codigo_rama,
                   CASE WHEN nivel_scian IN ('subrama', 'clase') THEN left(codigo_actividad, 5) END AS codigo_subrama,
                   {", ".join(CE_INDICATORS)}
            FROM stg_ce__datos
            JOIN (SELECT codigo, lower(clasificador) AS nivel_scian FROM stg_ce__actividades) ON codigo = codigo_actividad""",
        "int_cp__datos_entidad": totals("censo_poblacion_ent_sk", "entidad", ("anio", "cve_ent")),
        "int_cp__datos_municipio": totals("censo_poblacion_mun_sk", "municipio", ("anio", "cve_ent", "cve_mun")),
        "int_dof__asignaciones": f"""
            SELECT {_key("anio", "ramo", "anexo", "fondo", "cve_ent")} AS asignacion_sk, *
            FROM stg_dof__asignaciones WHERE cve_ent IS NOT NULL AND NOT es_total AND NOT es_consolidado""",
    }


def publish_views(spark: SparkSession, location: str) -> list[str]:
    """Register the staging and intermediate models as (unqualified) temporary views; returns their names."""
    texts = view_texts(location)
    for name in STAGING + INTERMEDIATE:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {texts[name]}")
    return list(texts)
