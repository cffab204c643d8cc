"""Profiles of the raw sources: what the cleaning steps fix and what they lose.

Each profile is one distributed pass over a table (or a grouped count); per-column
statistics of a table are computed in a single aggregate and then turned into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.functions.codes import level_from_blanks, level_from_zero_codes
from statmart.functions.text import UNICODE_SPACES, normalize_text, trim_spaces
from statmart.operators.lookups import resolve_names
from statmart.operators.quality import union_all
from statmart.plans.models import MODELS_SQL, Pipeline
from statmart.plans.staging import state_alias_table
from statmart.sources.raw import RawTables
from statmart.sources.schemas import RAW_SCHEMAS


def census_rows_by_level(spark: SparkSession, location: str) -> DataFrame:
    """Raw rows per source, year and derived geographic level (totals and detail mixed)."""
    raw = RawTables(spark, location)
    ce = raw["ce_datos"].select(F.lit("ce").alias("source"), "anio", level_from_blanks("entidad", "municipio").alias("nivel_geografico"))
    cp = raw["cp_datos"].select(
        F.lit("cp").alias("source"), "anio", level_from_zero_codes("entidad", "mun", "loc", "ageb", "mza").alias("nivel_geografico")
    )
    both = ce.unionByName(cp)
    return both.groupBy("source", "anio", "nivel_geografico").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def _names_by_text(raw_allocations: DataFrame) -> DataFrame:
    """Allocation rows grouped by trimmed state text (partial sums before the shuffle)."""
    return raw_allocations.groupBy(trim_spaces("entidad").alias("entidad_original")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.coalesce(F.col("es_total"), F.lit(False)) | F.coalesce(F.col("es_consolidado"), F.lit(False)))
        .cast("bigint")
        .alias("flagged_rows"),
        F.sum("anual").cast("double").alias("anual_total"),
    )


def _resolve(spark: SparkSession, names: DataFrame) -> DataFrame:
    """Normalize and resolve each distinct text once (resolution depends on the text only)."""
    return resolve_names(
        names,
        normalize_text("entidad_original"),
        state_alias_table(spark),
        "nombre_normalizado",
        "cve_ent",
        "entidad_normalizada",
        "cve_ent",
    )


def normalize_state_names(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct trimmed state text with its normalized form, code and row count."""
    raw = RawTables(spark, location)["dof_asignaciones"]
    resolved = _resolve(spark, _names_by_text(raw))
    return resolved.select("entidad_original", "entidad_normalizada", "cve_ent", "row_count")


def unresolved_state_names(spark: SparkSession, location: str) -> DataFrame:
    """State texts that resolve to no code, with the rows and money they carry."""
    raw = RawTables(spark, location)["dof_asignaciones"]
    resolved = _resolve(spark, _names_by_text(raw))
    return resolved.where(F.col("cve_ent").isNull()).select(
        "entidad_original", "entidad_normalizada", "row_count", "flagged_rows", "anual_total"
    )


def dropped_census_activity_rows(spark: SparkSession, location: str) -> DataFrame:
    """Staged census rows lost by the catalogue join: NULL, blank or uncatalogued codes."""
    p = Pipeline(spark, location)
    staged = p["stg_ce__datos"].select("codigo_actividad")
    codes = p["stg_ce__actividades"].select(F.col("codigo").alias("__codigo")).where(F.col("__codigo").isNotNull())
    lost = staged.join(codes, staged["codigo_actividad"] == codes["__codigo"], "left_anti")
    return lost.groupBy("codigo_actividad").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def _per_column_rows(table: str, stats: DataFrame, columns: Sequence[str], fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row aggregate with ``<i>__<field>`` columns into one row per column."""
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            *[F.col(f"c{i}__{f}").cast(t).alias(f) for f, t in fields],
        )
        for i, c in enumerate(columns)
    ]
    return stats.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# Columns aggregated per pass: wide aggregates are split so that each stays within
# whole-stage code generation's field limit; each pass reads only its own columns.
AGGREGATE_CHUNK = 64

# Trim of Unicode space separators in SQL form, matching the trim used by the pipeline.
_TRIM = "btrim({col}, '" + UNICODE_SPACES + "')"


def _chunks(cols: Sequence[str], size: int = AGGREGATE_CHUNK) -> list[list[str]]:
    return [list(cols[i : i + size]) for i in range(0, len(cols), size)]


def _stacked(stats: DataFrame, table: str, columns: Sequence[str], fields: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per column from a one-row aggregate holding ``<field>_<i>`` values."""
    pairs = ", ".join(f"'{c}', " + ", ".join(f"`{f}_{i}`" for f in fields) for i, c in enumerate(columns))
    names = ", ".join(["column_name", *fields])
    return stats.selectExpr(f"'{table}' AS table_name", f"stack({len(columns)}, {pairs}) AS ({names})", *extra)


def profile_null_counts(spark: SparkSession, location: str) -> DataFrame:
    """NULL cells per column of every raw table, next to the table's row count."""
    raw = RawTables(spark, location)
    parts = []
    for name in RAW_SCHEMAS:
        df = raw[name]
        for cols in _chunks(df.columns):
            stats = df.selectExpr("count(1) AS row_count", *[f"count(`{c}`) AS `filled_{i}`" for i, c in enumerate(cols)])
            long = _stacked(stats, name, cols, ["filled"], ["row_count"])
            parts.append(long.selectExpr("table_name", "column_name", "row_count", "row_count - filled AS null_count"))
    return union_all(parts)


def profile_padded_values(spark: SparkSession, location: str) -> DataFrame:
    """Per text column: values with leading or trailing spaces, their longest length, blanks."""
    raw = RawTables(spark, location)
    parts = []
    for name in RAW_SCHEMAS:
        df = raw[name]
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        for cols in _chunks(text_cols):
            aggs = []
            for i, c in enumerate(cols):
                trimmed = _TRIM.format(col=f"`{c}`")
                padded = f"(`{c}` IS NOT NULL AND `{c}` <> {trimmed})"
                aggs += [
                    f"count_if({padded}) AS `padded_count_{i}`",
                    f"max(CASE WHEN {padded} THEN char_length(`{c}`) END) AS `max_padded_length_{i}`",
                    f"count_if({trimmed} = '') AS `blank_count_{i}`",
                ]
            long = _stacked(df.selectExpr(*aggs), name, cols, ["padded_count", "max_padded_length", "blank_count"])
            parts.append(
                long.selectExpr(
                    "table_name",
                    "column_name",
                    "CAST(padded_count AS BIGINT) AS padded_count",
                    "CAST(max_padded_length AS INT) AS max_padded_length",
                    "CAST(blank_count AS BIGINT) AS blank_count",
                )
            )
    return union_all(parts)


def profile_blank_key_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Economic-census rows by which geographic keys are blank (NULL when the key is NULL)."""
    raw = RawTables(spark, location)["ce_datos"]
    return raw.groupBy(
        (trim_spaces("entidad") == "").alias("entidad_blank"), (trim_spaces("municipio") == "").alias("municipio_blank")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def profile_raw_state_names(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct raw state spelling, untrimmed, with its frequency and length."""
    raw = RawTables(spark, location)["dof_asignaciones"]
    return raw.groupBy("entidad").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        "entidad", "row_count", F.length("entidad").cast("int").alias("char_length")
    )


JUNK_MARKERS = ("*", "TOTAL", "Consolidado")


def profile_junk_rows(spark: SparkSession, location: str, markers: Sequence[str] = JUNK_MARKERS) -> DataFrame:
    """Allocation rows whose raw state text contains a junk marker (case-sensitive)."""
    raw = RawTables(spark, location)["dof_asignaciones"]
    pred = None
    for m in markers:
        c = F.col("entidad").contains(m)
        pred = c if pred is None else pred | c
    return raw.where(pred).select("id", "anio", "entidad", "es_total", "es_consolidado")


# Reference SQL (DuckDB) of the profiles, for the tests.
CENSUS_ROWS_BY_LEVEL_SQL = (
    MODELS_SQL
    + """SELECT 'ce' AS source, anio, nivel_geografico, count(*) AS row_count FROM stg_ce__datos GROUP BY ALL
UNION ALL SELECT 'cp', anio, nivel_geografico, count(*) FROM stg_cp__datos GROUP BY ALL"""
)
NORMALIZE_STATE_NAMES_SQL = (
    MODELS_SQL
    + "SELECT entidad_original, entidad_normalizada, cve_ent, count(*) AS row_count FROM stg_dof__asignaciones GROUP BY ALL"
)
UNRESOLVED_STATE_NAMES_SQL = (
    MODELS_SQL
    + """SELECT entidad_original, entidad_normalizada, count(*) AS row_count,
    count(*) FILTER (WHERE es_total OR es_consolidado) AS flagged_rows, sum(anual) AS anual_total
FROM stg_dof__asignaciones WHERE cve_ent IS NULL GROUP BY ALL"""
)
DROPPED_CENSUS_ACTIVITY_ROWS_SQL = (
    MODELS_SQL
    + """SELECT codigo_actividad, count(*) AS row_count FROM stg_ce__datos
WHERE codigo_actividad IS NULL OR codigo_actividad NOT IN (SELECT codigo FROM stg_ce__actividades WHERE codigo IS NOT NULL)
GROUP BY ALL"""
)
PROFILE_BLANK_KEY_COMBINATIONS_SQL = """SELECT trim(entidad) = '' AS entidad_blank, trim(municipio) = '' AS municipio_blank,
    count(*) AS row_count FROM ce_datos GROUP BY ALL"""
PROFILE_RAW_STATE_NAMES_SQL = (
    "SELECT entidad, count(*) AS row_count, length(entidad) AS char_length FROM dof_asignaciones GROUP BY entidad"
)
PROFILE_JUNK_ROWS_SQL = """SELECT id, anio, entidad, es_total, es_consolidado FROM dof_asignaciones
WHERE contains(entidad, '*') OR contains(entidad, 'TOTAL') OR contains(entidad, 'Consolidado')"""
