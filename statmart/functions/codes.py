"""Code hierarchies and labels as Column expressions.

Geography is encoded by blank or all-zero codes, industry by code prefixes; both are
decoded with ``CASE`` chains so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.domain import BRANCH_LABELS, MONTHS, SCIAN_COMPOSITE_SECTORS, SCIAN_LEVEL_LABELS
from statmart.functions.text import trim_spaces


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_from_blanks(state: Column | str, municipality: Column | str) -> Column:
    """Geographic level of an economic-census row from its trimmed raw keys.

    Both blank: nacional; only the municipality blank: entidad; neither: municipio.
    Anything else, a NULL key included, gives NULL.
    """
    e = trim_spaces(state)
    m = trim_spaces(municipality)
    return (
        F.when((e == "") & (m == ""), "nacional")
        .when((e != "") & (m == ""), "entidad")
        .when((e != "") & (m != ""), "municipio")
    )


def level_from_zero_codes(
    state: Column | str,
    municipality: Column | str,
    locality: Column | str,
    tract: Column | str,
    block: Column | str,
) -> Column:
    """Geographic level of a population-census row from its all-zero codes.

    First match wins; a NULL code fails its test and falls through, at worst to manzana.
    """
    e, m, loc, ageb, mza = (trim_spaces(c) for c in (state, municipality, locality, tract, block))
    return (
        F.when(e == "00", "nacional")
        .when((m == "000") & (loc == "0000"), "entidad")
        .when((loc == "0000") & (ageb == "0000") & (mza == "000"), "municipio")
        .when((ageb == "0000") & (mza == "000"), "localidad")
        .when(mza == "000", "ageb")
        .otherwise("manzana")
    )


def sector_of(code: Column | str, composites: Sequence = SCIAN_COMPOSITE_SECTORS) -> Column:
    """Two-digit sector code, with composite sectors (31-33, 48-49) folded together."""
    prefix = F.substring(_col(code), 1, 2)
    expr = None
    for members, label in composites:
        cond = prefix.isin(*members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return prefix if expr is None else expr.otherwise(prefix)


def ancestor_code(code: Column | str, level: Column | str, length: int, levels: Sequence[str]) -> Column:
    """Code prefix of ``length`` characters, set only when the row's level is in ``levels``."""
    return F.when(_col(level).isin(*levels), F.substring(_col(code), 1, length))


def parent_code(
    code: Column | str,
    level: Column | str,
    prefix_lengths: Sequence[tuple[str, int]] = (("rama", 3), ("subrama", 4), ("clase", 5)),
    composites: Sequence = SCIAN_COMPOSITE_SECTORS,
) -> Column:
    """Parent in the industry tree: NULL for sectors, the sector for subsectors, else a prefix."""
    lv = _col(level)
    expr = F.when(lv == "sector", F.lit(None).cast("string")).when(lv == "subsector", sector_of(code, composites))
    for name, length in prefix_lengths:
        expr = expr.when(lv == name, F.substring(_col(code), 1, length))
    return expr


def level_label(level: Column | str) -> Column:
    """Sortable industry level label ('1. Sector' … '5. Clase'); NULL for anything else."""
    lv = _col(level)
    expr = None
    for name, label in SCIAN_LEVEL_LABELS:
        expr = F.when(lv == name, label) if expr is None else expr.when(lv == name, label)
    return expr


def levels_for_labels(labels: Sequence[str]) -> list[str]:
    """Inverse of :func:`level_label` for a selection of labels (unknown labels match nothing)."""
    by_label = {label: name for name, label in SCIAN_LEVEL_LABELS}
    return [by_label[x] for x in labels if x in by_label]


def branch_label(branch: Column | str) -> Column:
    """Budget branch type: Participaciones, Aportaciones, Provisiones…, else 'Otro (ramo N)'."""
    r = _col(branch)
    expr = None
    for number, label in BRANCH_LABELS:
        expr = F.when(r == number, label) if expr is None else expr.when(r == number, label)
    return expr.otherwise(F.concat(F.lit("Otro (ramo "), r.cast("string"), F.lit(")")))


def month_number(name: Column | str) -> Column:
    """Month number 1–12 of a Spanish month name, NULL for anything else."""
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(name))
