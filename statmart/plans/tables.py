"""Every pipeline model as a function of (spark, location of the raw sources).

Each returns the lazy DataFrame of one staging, intermediate or mart table computed from
the raw tables, for ad-hoc use without storing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmart.plans.models import MODELS_SQL, Pipeline


def staged_economic_census(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_ce__datos"]


def staged_activity_catalogue(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_ce__actividades"]


def staged_geography_catalogue(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_ce__entidades_municipios"]


def staged_size_strata(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_ce__estratos"]


def staged_economic_dictionary(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_ce__diccionarios"]


def staged_population_census(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_cp__datos"]


def staged_population_dictionary(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_cp__diccionarios"]


def staged_allocations(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["stg_dof__asignaciones"]


def economic_census_with_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["int_ce__datos"]


def population_state_totals(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["int_cp__datos_entidad"]


def population_municipal_totals(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["int_cp__datos_municipio"]


def valid_allocations(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["int_dof__asignaciones"]


def state_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_entidades"]


def municipality_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_municipios"]


def strata_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_estratos"]


def industry_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_scian"]


def economic_indicator_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_ce_indicadores"]


def population_indicator_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_cp_indicadores"]


def fund_dimension(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["dim_fondos_federales"]


def economic_census_fact(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["fct_censo_economico"]


def population_state_fact(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["fct_censo_poblacion_entidad"]


def population_municipal_fact(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["fct_censo_poblacion_municipio"]


def annual_allocation_fact(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["fct_asignaciones_federales"]


def monthly_allocation_fact(spark: SparkSession, location: str) -> DataFrame:
    return Pipeline(spark, location)["fct_dof_asignaciones_mensuales"]


# Reference SQL (DuckDB) of each model, for the tests.
STAGED_ECONOMIC_CENSUS_SQL = MODELS_SQL + "SELECT * FROM stg_ce__datos"
STAGED_ACTIVITY_CATALOGUE_SQL = MODELS_SQL + "SELECT * FROM stg_ce__actividades"
STAGED_GEOGRAPHY_CATALOGUE_SQL = MODELS_SQL + "SELECT * FROM stg_ce__entidades_municipios"
STAGED_SIZE_STRATA_SQL = MODELS_SQL + "SELECT * FROM stg_ce__estratos"
STAGED_ECONOMIC_DICTIONARY_SQL = MODELS_SQL + "SELECT * FROM stg_ce__diccionarios"
STAGED_POPULATION_CENSUS_SQL = MODELS_SQL + "SELECT * FROM stg_cp__datos"
STAGED_POPULATION_DICTIONARY_SQL = MODELS_SQL + "SELECT * FROM stg_cp__diccionarios"
STAGED_ALLOCATIONS_SQL = MODELS_SQL + "SELECT * FROM stg_dof__asignaciones"
ECONOMIC_CENSUS_WITH_HIERARCHY_SQL = MODELS_SQL + "SELECT * FROM int_ce__datos"
POPULATION_STATE_TOTALS_SQL = MODELS_SQL + "SELECT * FROM int_cp__datos_entidad"
POPULATION_MUNICIPAL_TOTALS_SQL = MODELS_SQL + "SELECT * FROM int_cp__datos_municipio"
VALID_ALLOCATIONS_SQL = MODELS_SQL + "SELECT * FROM int_dof__asignaciones"
STATE_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_entidades"
MUNICIPALITY_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_municipios"
STRATA_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_estratos"
INDUSTRY_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_scian"
ECONOMIC_INDICATOR_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_ce_indicadores"
POPULATION_INDICATOR_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_cp_indicadores"
FUND_DIMENSION_SQL = MODELS_SQL + "SELECT * FROM dim_fondos_federales"
ECONOMIC_CENSUS_FACT_SQL = MODELS_SQL + "SELECT * FROM fct_censo_economico"
POPULATION_STATE_FACT_SQL = MODELS_SQL + "SELECT * FROM fct_censo_poblacion_entidad"
POPULATION_MUNICIPAL_FACT_SQL = MODELS_SQL + "SELECT * FROM fct_censo_poblacion_municipio"
ANNUAL_ALLOCATION_FACT_SQL = MODELS_SQL + "SELECT * FROM fct_asignaciones_federales"
MONTHLY_ALLOCATION_FACT_SQL = MODELS_SQL + "SELECT * FROM fct_dof_asignaciones_mensuales"
