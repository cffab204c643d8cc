"""The as-of census lookup and the previous-year look-back of the allocation queries, against brute force."""

import random

import pytest

from statmart.plans.per_capita import latest_at_or_before


def brute_force(events, reference):
    out = []
    for key, time, amount in events:
        earlier = [r for r in reference if key is not None and time is not None and r[0] == key and r[1] is not None and r[1] <= time]
        best = max(earlier, key=lambda r: r[1]) if earlier else (None, None, None)
        out.append((key, time, amount, best[1], best[2]))
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_as_of_handles_ties_nulls_and_missing_history(spark):
    events = [
        ("01", 2020, 10.0),  # a census in the same year matches
        ("01", 2019, 5.0),  # only the older census is at or before
        ("01", 2009, 1.0),  # no census yet
        ("02", 2025, 7.0),  # the reference value itself is NULL (ambiguous total)
        ("03", 2021, 2.0),  # key without any reference row
        (None, 2021, 3.0),  # NULL key never matches
        ("01", None, 4.0),  # NULL time never matches
        ("01", 2020, 10.0),  # repeated event row stays repeated
    ]
    reference = [("01", 2010, 100.0), ("01", 2020, 120.0), ("02", 2020, None), (None, 2000, 9.0), ("02", None, 8.0)]
    ev = spark.createDataFrame(events, "cve_ent string, anio int, monto double")
    ref = spark.createDataFrame(reference, "cve_ent string, anio int, poblacion double")
    got = rows(latest_at_or_before(ev, ref, "cve_ent", "anio", ["poblacion"]))
    expected = sorted(brute_force(events, reference), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert got == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_as_of_equals_brute_force_on_random_rows(spark, seed):
    rnd = random.Random(seed)
    keys = ["01", "02", "03", None]
    events = [(rnd.choice(keys), rnd.choice([None, *range(2000, 2030)]), float(i)) for i in range(200)]
    reference = list({(k, t): (k, t, rnd.choice([None, float(t)])) for k, t in ((rnd.choice(keys), rnd.randrange(1995, 2030)) for _ in range(40))}.values())
    ev = spark.createDataFrame(events, "cve_ent string, anio int, monto double").repartition(3)
    ref = spark.createDataFrame(reference, "cve_ent string, anio int, poblacion double")
    got = rows(latest_at_or_before(ev, ref, "cve_ent", "anio", ["poblacion"]))
    expected = sorted(brute_force(events, reference), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert got == expected


def test_only_the_latest_record_of_a_fund_counts(spark):
    from statmart.domain import MONTHS
    from statmart.plans.yearly_money import yearly_state_money

    # Year, state, branch, annex, fund, record id, January, February; made up for the test.
    records = [
        (2024, "01", 33, 1, "a", 5, 10.0, 1.0),
        (2024, "01", 33, 1, "a", 7, 20.0, None),  # corrects record 5
        (2024, "01", 33, 1, "a", 7, 20.0, None),  # delivered again
        (2024, "01", 33, None, None, 8, 3.0, 4.0),
        (2024, "02", 33, 1, "a", 9, None, None),  # no amounts at all
        (2025, "02", 33, 1, "a", 1, 6.0, 0.0),
        (2025, "02", 33, 1, "a", 2, None, None),  # withdraws record 1
        (2025, "03", 33, 1, "a", 3, 0.0, None),
    ]
    schema = "anio int, cve_ent string, ramo int, anexo int, fondo string, id_fuente long, " + ", ".join(f"{m} double" for m in MONTHS)
    df = spark.createDataFrame([r + (None,) * (len(MONTHS) - 2) for r in records], schema).repartition(3)
    assert {(r.anio, r.cve_ent): r.monto for r in yearly_state_money(df).collect()} == {(2024, "01"): 27.0, (2025, "03"): 0.0}


def test_previous_year_value_needs_the_exact_previous_year(spark):
    from statmart.plans.allocation_trends import previous_year_value

    rows = [
        ("01", 2019, 5.0),
        ("01", 2020, 0.0),
        ("01", 2021, 7.0),  # previous total is zero
        ("01", 2023, 9.0),  # 2022 is missing
        ("02", 2021, None),
        ("02", 2022, 4.0),  # previous total is NULL
        (None, 2020, 1.0),
        (None, 2021, 2.0),  # NULL key never pairs
        ("03", None, 3.0),
        ("03", 2000, 6.0),  # follows a NULL year only
    ]
    df = spark.createDataFrame(rows, "k string, y int, v double").repartition(3)
    got = {(r.k, r.y): r.prev for r in previous_year_value(df, "k", "y", "v", "prev").collect()}
    by_key = {(k, y): v for k, y, v in rows}
    expected = {(k, y): (by_key.get((k, y - 1)) if k is not None and y is not None else None) for k, y, _ in rows}
    assert got == expected
