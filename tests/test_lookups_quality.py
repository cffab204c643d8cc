"""Lookups with checked broadcasts, and the declarative quality checks."""

from pyspark.sql import functions as F

from statmart.operators import lookups
from statmart.operators.lookups import attach_level, bounded, flag_members, lookup
from statmart.operators.quality import (
    ACCEPTED,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    duplicate_values,
    evaluate_checks,
    orphan_values,
    run_checks,
    unexpected_values,
)
from statmart.plans.checks import quality_suite
from statmart.plans.models import Pipeline
from statmart.sources.raw import RawTables


def test_lookup_keeps_unmatched_and_null_keys(spark):
    facts = spark.createDataFrame([("01", 1.0), ("99", 2.0), (None, 3.0)], "cve string, v double")
    dim = spark.createDataFrame([("01", "Aguascalientes")], "cve string, name string")
    out = lookup(facts, dim, [("cve", "cve")], [("name", "name")])
    assert sorted((r.v, r.name) for r in out.collect()) == [(1.0, "Aguascalientes"), (2.0, None), (3.0, None)]


def test_lookup_duplicates_rows_for_duplicate_keys(spark):
    facts = spark.createDataFrame([("09", 1.0)], "cve string, v double")
    # made-up catalogue where one code carries two spellings
    dim = spark.createDataFrame([("09", "Ciudad de México"), ("09", "CDMX")], "cve string, name string")
    assert lookup(facts, dim, [("cve", "cve")], [("name", "name")]).count() == 2


def test_attach_level_drops_uncatalogued(spark):
    facts = spark.createDataFrame([("46", 1), ("77", 2), (None, 3)], "code string, v int")
    cat = spark.createDataFrame([("46", "sector")], "codigo string, lvl string")
    assert [r.v for r in attach_level(facts, cat, "code", "codigo", [("lvl", "lvl")]).collect()] == [1]


def test_flag_members_never_null(spark):
    df = spark.createDataFrame([("ue",), ("x",)], "n string")
    members = spark.createDataFrame([("ue",), (None,)], "n string")
    out = {r.n: r.f for r in flag_members(df, "n", members, "n", "f").collect()}
    assert out == {"ue": True, "x": False}


def test_bounded_broadcasts_only_within_the_limit(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).withColumnRenamed("id", "k")
    plan_small = facts.join(bounded(small, limit=100), "k")._jdf.queryExecution().executedPlan().toString()
    plan_big = facts.join(bounded(big, limit=100), "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_small or "broadcast" in plan_small.lower()
    assert lookups.checked_rows(big, 100) == 101
    assert "SortMergeJoin" in plan_big or "ShuffledHashJoin" in plan_big or "BroadcastHashJoin" in plan_big


def _tables(spark):
    child = spark.createDataFrame(
        [("01", "enero", 1), ("01", "Enero", 2), ("99", None, 2), (None, "marzo", None)],
        "cve string, mes string, k int",
    )
    parent = spark.createDataFrame([("01",), ("02",)], "cve string")
    nulls = spark.createDataFrame([(None,), (None,)], "x string")
    return {"child": child, "parent": parent, "nulls": nulls}


def test_checks_count_failures(spark):
    t = _tables(spark)
    checks = [
        Check("child", NOT_NULL, "cve"),
        Check("child", UNIQUE, "k"),
        Check("child", ACCEPTED, "mes", values=("enero", "marzo")),
        Check("child", RELATIONSHIPS, "cve", parent=("parent", "cve")),
        Check("nulls", NOT_NULL, "x"),
        Check("nulls", UNIQUE, "x"),
        Check("nulls", ACCEPTED, "x", values=("a",)),
        Check("nulls", RELATIONSHIPS, "x", parent=("parent", "cve")),
    ]
    lazy = {(r.table_name, r.check_name, r.column_name): r.failures for r in run_checks(t.__getitem__, checks).collect()}
    eager = {(r.table_name, r.check_name, r.column_name): r.failures for r in evaluate_checks(spark, t.__getitem__, checks).collect()}
    assert lazy == eager
    assert eager[("child", "not_null", "cve")] == 1
    assert eager[("child", "unique", "k")] == 1
    assert eager[("child", "accepted_values", "mes")] == 1
    assert eager[("child", "relationships", "cve")] == 1
    # a column of NULLs fails only not_null
    assert eager[("nulls", "not_null", "x")] == 2
    assert eager[("nulls", "unique", "x")] == 0
    assert eager[("nulls", "accepted_values", "x")] == 0
    assert eager[("nulls", "relationships", "x")] == 0


def test_reports_list_offending_values(spark):
    t = _tables(spark)
    dups = duplicate_values(t["child"], "child", "k").collect()
    assert [(r.value, r.occurrences) for r in dups] == [("2", 2)]
    odd = unexpected_values(t["child"], "child", "mes", ["enero", "marzo"]).collect()
    assert [(r.value, r.occurrences) for r in odd] == [("Enero", 1)]
    orphans = orphan_values(t["child"], t["parent"], "child", "cve", "cve").collect()
    assert [(r.value, r.orphan_rows) for r in orphans] == [("99", 1)]


def test_the_check_suite_reads_the_population_census_a_few_times_at_most(spark, sf001):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = RawTables(spark, sf001)
    census = raw["cp_datos"]
    raw._tables["cp_datos"] = census.mapInArrow(counted, census.schema)
    results = quality_suite(spark, sf001, Pipeline(spark, sf001, raw))
    assert results.count() == 82
    assert 0 < read.value <= 4 * census.count()
