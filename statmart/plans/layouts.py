"""How the rows of each mart table are laid out in files."""

from __future__ import annotations

from statmart.sources.store import Layout

# Storage layout of each mart. Census facts are laid out for the dashboard filters:
# partitions by year and geographic level, files sorted by industry level, state and
# sector; population facts sorted by indicator; the monthly fact by year, state,
# branch and month.
LAYOUTS: dict[str, Layout] = {
    "dim_entidades": Layout(cluster_by=("cve_ent",), sort_by=("cve_ent",)),
    "dim_municipios": Layout(cluster_by=("cvegeo",), sort_by=("cvegeo",)),
    "dim_estratos": Layout(cluster_by=("id_estrato",), sort_by=("id_estrato",)),
    "dim_scian": Layout(cluster_by=("codigo",), sort_by=("codigo",)),
    "dim_ce_indicadores": Layout(cluster_by=("nombre_columna",), sort_by=("nombre_columna",)),
    "dim_cp_indicadores": Layout(cluster_by=("nombre_columna",), sort_by=("nombre_columna",)),
    "dim_fondos_federales": Layout(cluster_by=("ramo", "anexo", "fondo"), sort_by=("ramo", "anexo", "fondo")),
    "fct_censo_economico": Layout(
        cluster_by=("anio", "nivel_geografico", "nivel_scian", "cve_ent", "codigo_sector"),
        sort_by=("nivel_scian", "cve_ent", "codigo_sector"),
        partition_by=("anio", "nivel_geografico"),
    ),
    # Every indicator holds one row per published total, so hashing by indicator spreads
    # the rows evenly without a sampling pass.
    "fct_censo_poblacion_entidad": Layout(hash_by=("indicador",), sort_by=("indicador", "cve_ent", "anio")),
    "fct_censo_poblacion_municipio": Layout(hash_by=("indicador",), sort_by=("indicador", "cve_ent", "cve_mun", "anio")),
    "fct_asignaciones_federales": Layout(cluster_by=("anio", "cve_ent", "ramo"), sort_by=("anio", "cve_ent", "ramo")),
    "fct_dof_asignaciones_mensuales": Layout(
        cluster_by=("anio", "cve_ent", "ramo", "mes_numero"), sort_by=("anio", "cve_ent", "ramo", "mes_numero")
    ),
    "indicator_history": Layout(cluster_by=("source", "nombre_columna"), sort_by=("source", "nombre_columna", "valid_from")),
}
