"""Staging: clean each raw table in one projection.

Every function is a pure DataFrame -> DataFrame step; wide tables are handled with a
single ``select`` so the plan stays one projection over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.domain import (
    CE_DICTIONARY_EXCLUDED,
    CE_DICTIONARY_EXCLUDED_PREFIX,
    CE_INDICATORS,
    CP_DICTIONARY_EXCLUDED,
    CP_KEY_COLUMNS,
    MONTHS,
    STATE_ALIASES,
)
from statmart.functions.codes import level_from_blanks, level_from_zero_codes
from statmart.functions.text import blank_to_null, normalize_text, trim_spaces
from statmart.operators.lookups import resolve_names
from statmart.operators.reshape import pass_through
from statmart.sources.raw import inline_table


def stage_economic_census(raw: DataFrame, indicators: Sequence[str] = CE_INDICATORS) -> DataFrame:
    """Trim codes, turn blanks into NULL, derive the geographic level; indicators pass through.

    The level is derived from the trimmed raw text before blanks become NULL, so a raw
    NULL key gives a NULL level.
    """
    return raw.select(
        F.col("id").alias("id_fuente"),
        "anio",
        blank_to_null("entidad").alias("cve_ent"),
        blank_to_null("municipio").alias("cve_mun"),
        blank_to_null("codigo").alias("codigo_actividad"),
        blank_to_null("id_estrato").alias("id_estrato"),
        *[blank_to_null(c).alias(c) for c in ("sector", "subsector", "rama", "subrama", "clase", "cvegeo")],
        level_from_blanks("entidad", "municipio").alias("nivel_geografico"),
        *pass_through(raw, indicators),
    )


def stage_activity_catalogue(raw: DataFrame) -> DataFrame:
    """Industry catalogue with code, description and level name trimmed (case kept)."""
    return raw.select(*[trim_spaces(c).alias(c) for c in ("codigo", "descripcion", "clasificador")])


def stage_geography_catalogue(raw: DataFrame) -> DataFrame:
    """State and municipality catalogue with codes and names trimmed."""
    cols = ("cvegeo", "cve_ent", "nombre_entidad", "cve_mun", "nombre_municipio")
    return raw.select(*[trim_spaces(c).alias(c) for c in cols])


def stage_size_strata(raw: DataFrame) -> DataFrame:
    """Business-size strata with id and description trimmed."""
    return raw.select(trim_spaces("id_estrato").alias("id_estrato"), trim_spaces("descripcion").alias("descripcion"))


def _stage_dictionary(raw: DataFrame) -> DataFrame:
    return raw.select(
        "anio",
        F.lower(trim_spaces("nombre_columna")).alias("nombre_columna"),
        *[trim_spaces(c).alias(c) for c in ("descripcion", "tipo_dato", "longitud", "codigos_validos")],
    )


def stage_economic_dictionary(
    raw: DataFrame,
    excluded: Sequence[str] = CE_DICTIONARY_EXCLUDED,
    excluded_prefix: str | None = CE_DICTIONARY_EXCLUDED_PREFIX,
) -> DataFrame:
    """Economic-census dictionary: indicator entries only, names trimmed and lower-cased.

    Metadata names and names starting with the excluded prefix are dropped; so are NULL
    names (three-valued logic of NOT IN).
    """
    df = _stage_dictionary(raw)
    pred = ~F.col("nombre_columna").isin(list(excluded))
    if excluded_prefix:
        pred = pred & ~F.col("nombre_columna").startswith(excluded_prefix)
    return df.where(pred)


def stage_population_dictionary(raw: DataFrame, excluded: Sequence[str] = CP_DICTIONARY_EXCLUDED) -> DataFrame:
    """Population-census dictionary without geographic metadata entries or NULL names."""
    return _stage_dictionary(raw).where(~F.col("nombre_columna").isin(list(excluded)))


def population_indicators(raw: DataFrame) -> list[str]:
    """Indicator columns of the raw population census: every non-key column."""
    keys = set(CP_KEY_COLUMNS)
    return [c for c in raw.columns if c not in keys]


def stage_population_census(raw: DataFrame, indicators: Sequence[str] | None = None) -> DataFrame:
    """Trim codes and names and derive the level from zero codes; indicators pass through."""
    inds = population_indicators(raw) if indicators is None else list(indicators)
    return raw.select(
        F.col("id").alias("id_fuente"),
        "anio",
        trim_spaces("entidad").alias("cve_ent"),
        trim_spaces("mun").alias("cve_mun"),
        trim_spaces("loc").alias("cve_loc"),
        trim_spaces("ageb").alias("cve_ageb"),
        trim_spaces("mza").alias("cve_mza"),
        trim_spaces("nom_ent").alias("nombre_entidad"),
        trim_spaces("nom_mun").alias("nombre_municipio"),
        trim_spaces("nom_loc").alias("nombre_localidad"),
        trim_spaces("cvegeo").alias("cvegeo"),
        level_from_zero_codes("entidad", "mun", "loc", "ageb", "mza").alias("nivel_geografico"),
        *pass_through(raw, inds),
    )


def state_alias_table(spark: SparkSession, aliases: Sequence[tuple[str, str]] = STATE_ALIASES) -> DataFrame:
    return inline_table(spark, [("nombre_normalizado", T.StringType()), ("cve_ent", T.StringType())], aliases)


def stage_allocations(
    raw: DataFrame,
    aliases: Sequence[tuple[str, str]] = STATE_ALIASES,
    keep_source_columns: bool = True,
) -> DataFrame:
    """Trim text, normalize the free-text state name and resolve it to a state code.

    Every raw row is kept (junk and repeats included); unmatched names get a NULL code.
    """
    spark = raw.sparkSession
    base = raw.select(
        F.col("id").alias("id_fuente"),
        "anio",
        "ramo",
        "anexo",
        trim_spaces("fondo").alias("fondo"),
        trim_spaces("entidad").alias("entidad_original"),
        normalize_text("entidad").alias("__norm"),
        "es_total",
        "es_consolidado",
        "anual",
        *MONTHS,
        *([trim_spaces("url_fuente").alias("url_fuente"), trim_spaces("fecha_publicacion").alias("fecha_publicacion")] if keep_source_columns else []),
    )
    resolved = resolve_names(
        base, F.col("__norm"), state_alias_table(spark, aliases), "nombre_normalizado", "cve_ent", "entidad_normalizada", "cve_ent"
    )
    cols = [
        "id_fuente",
        "anio",
        "ramo",
        "anexo",
        "fondo",
        "entidad_original",
        "entidad_normalizada",
        "cve_ent",
        "es_total",
        "es_consolidado",
        "anual",
        *MONTHS,
    ]
    if keep_source_columns:
        cols += ["url_fuente", "fecha_publicacion"]
    return resolved.select(*cols)
