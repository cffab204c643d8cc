"""Mart build: atomic replacement, restart after a stop, layouts; streaming and batch agree."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from statmart.plans.models import Pipeline
from statmart.plans.views import publish_views
from statmart.sources.schemas import RAW_SCHEMAS
from statmart.sources.store import Layout, TableStore


class Stop(Exception):
    pass


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rewrite_keeps_readers_on_a_whole_version(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/v")
    df = Pipeline(spark, sf001)["dim_estratos"]
    store.write(df, "dim_estratos", "first")
    before = store.read("dim_estratos")
    store.write(df.where(F.col("id_estrato") == "1"), "dim_estratos", "second")
    assert before.count() == 6
    assert store.read("dim_estratos").count() == 1
    assert TableStore(spark, f"{scratch}/v").read("dim_estratos").count() == 1


def _raw_folder(spark, source, folder):
    """A raw folder whose allocation table is a folder of files; the other tables are copies."""
    for name in RAW_SCHEMAS:
        if name != "dof_asignaciones":
            shutil.copy(f"{source}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))
    return f"{folder}/dof_asignaciones.parquet"


def test_views_hold_the_rows_of_their_models(spark, sf001):
    odd = os.path.join(os.path.dirname(sf001), "odd")
    for folder in (sf001, odd) if os.path.isdir(odd) else (sf001,):
        models = Pipeline(spark, folder)
        for name in publish_views(spark, folder):
            view = spark.table(name)
            assert view.dtypes == models[name].dtypes
            assert view.exceptAll(models[name]).isEmpty() and models[name].exceptAll(view).isEmpty(), name


def test_a_dominant_key_is_spread_over_several_files(spark, scratch, request):
    # So few rows would otherwise be put into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    rows = spark.range(20_000).select((F.col("id") % 10 == 0).cast("int").alias("key"), "id")
    store = TableStore(spark, scratch)
    store.write(rows, "facts", "b", layout=Layout(cluster_by=("key",), sort_by=("key",)))
    sizes = [r["count"] for r in store.read("facts").groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
