"""Declared schemas of the raw source tables.

Codes are always text (they carry leading zeros), indicators and amounts are doubles.
Both censuses publish one column per indicator; all of them are declared.
"""

from __future__ import annotations

from pyspark.sql import types as T

from statmart.domain import CE_DETAIL_INDICATORS, CE_INDICATORS, CP_INDICATORS, CP_KEY_COLUMNS, MONTHS

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CE_DATOS = _schema(
    ("id", L),
    ("anio", I),
    ("entidad", S),
    ("municipio", S),
    ("codigo", S),
    ("id_estrato", S),
    ("sector", S),
    ("subsector", S),
    ("rama", S),
    ("subrama", S),
    ("clase", S),
    ("cvegeo", S),
    *[(c, D) for c in CE_INDICATORS],
)

CP_DATOS = _schema(
    ("id", L),
    ("anio", I),
    *[(c, S) for c in CP_KEY_COLUMNS[2:]],
    *[(c, D) for c in CP_INDICATORS],
)

DOF_ASIGNACIONES = _schema(
    ("id", L),
    ("anio", I),
    ("ramo", I),
    ("anexo", I),
    ("fondo", S),
    ("entidad", S),
    ("es_total", B),
    ("es_consolidado", B),
    ("anual", D),
    *[(m, D) for m in MONTHS],
    ("url_fuente", S),
    ("fecha_publicacion", S),
)

CE_CATALOGOS_ENTIDADES_MUNICIPIOS = _schema(
    ("cvegeo", S), ("cve_ent", S), ("nombre_entidad", S), ("cve_mun", S), ("nombre_municipio", S)
)
CE_CATALOGOS_ACTIVIDADES = _schema(("codigo", S), ("descripcion", S), ("clasificador", S))
CE_CATALOGOS_ESTRATOS = _schema(("id_estrato", S), ("descripcion", S))
DICCIONARIO = _schema(
    ("anio", I),
    ("nombre_columna", S),
    ("descripcion", S),
    ("tipo_dato", S),
    ("longitud", S),
    ("codigos_validos", S),
)
INDICADORES_CLAVE = _schema(("nombre_columna", S), ("es_clave", B))

# The eight raw sources of the production build, with their declared schemas.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "ce_datos": CE_DATOS,
    "ce_catalogos_actividades": CE_CATALOGOS_ACTIVIDADES,
    "ce_catalogos_entidades_municipios": CE_CATALOGOS_ENTIDADES_MUNICIPIOS,
    "ce_catalogos_estratos": CE_CATALOGOS_ESTRATOS,
    "ce_diccionarios_datos": DICCIONARIO,
    "cp_datos": CP_DATOS,
    "cp_diccionarios_datos": DICCIONARIO,
    "dof_asignaciones": DOF_ASIGNACIONES,
}

# Lookup tables loaded next to the sources (the tutorial's key-indicator seed).
SEED_SCHEMAS: dict[str, T.StructType] = {"indicadores_clave": INDICADORES_CLAVE}

# The economic census at its finest detail: class, municipality and size band, without totals.
CE_DETALLE_CLASES = _schema(
    ("id", L), ("anio", I), ("entidad", S), ("municipio", S), ("codigo", S), ("id_estrato", S), *[(c, D) for c in CE_DETAIL_INDICATORS]
)
DETAIL_SCHEMAS: dict[str, T.StructType] = {"ce_detalle_clases": CE_DETALLE_CLASES}
