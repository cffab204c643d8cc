"""Inputs are known by their content: files rewritten under the same name are read anew."""

import pytest
from pyspark.sql import functions as F

from statmart.domain import CP_INDICATORS
from statmart.sources.raw import MissingColumnError, content_identity, read_source
from statmart.sources.schemas import RAW_SCHEMAS


def _write(spark, folder, name, n=2, without=(), extra=()):
    """A small invented table with the declared columns and NULL values."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields if f.name not in without]
    spark.range(n).select(*columns, *[F.lit(1.0).alias(e) for e in extra]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_rewritten_file_has_another_identity(spark, scratch):
    _write(spark, scratch, "ce_catalogos_estratos", 2)
    path = f"{scratch}/ce_catalogos_estratos.parquet"
    first = content_identity(spark, [path])
    assert content_identity(spark, [path]) == first
    _write(spark, scratch, "ce_catalogos_estratos", 3)
    assert content_identity(spark, [path]) != first


def test_a_column_that_disappears_fails_the_load_by_name(spark, scratch):
    _write(spark, scratch, "cp_datos")
    assert read_source(spark, scratch, "cp_datos").count() == 2
    _write(spark, scratch, "cp_datos", without=("pobtot",))
    with pytest.raises(MissingColumnError, match="pobtot"):
        read_source(spark, scratch, "cp_datos")


def test_extra_columns_are_no_indicators(spark, scratch):
    _write(spark, scratch, "cp_datos", extra=("another",))
    columns = read_source(spark, scratch, "cp_datos").columns
    assert "another" not in columns
    assert [c for c in columns if c in CP_INDICATORS] == list(CP_INDICATORS)
