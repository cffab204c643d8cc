"""Comparison of names regardless of case, accents and footnote marks."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _marked_letters() -> tuple[str, str]:
    """Every lower-case letter that has marks in one character with it, and the letters alone."""
    marked, plain = [], []
    for code in range(128, sys.maxunicode + 1):
        first, *rest = unicodedata.normalize("NFD", chr(code))
        if rest and first.isalpha() and chr(code).islower() and all(unicodedata.category(c).startswith("M") for c in rest):
            marked.append(chr(code))
            plain.append(first)
    return "".join(marked), "".join(plain)


def comparable_name(name: Column) -> Column:
    """``name`` without asterisks, case and marks on letters, and with single spaces; NULL stays NULL.

    Two names are the same apart from these if the results are equal.
    """
    text = F.regexp_replace(F.lower(F.regexp_replace(name, "[*]", "")), r"\p{M}", "")
    text = F.translate(text, *_marked_letters())
    return F.trim(F.regexp_replace(text, r"[\s\x0B\x85\p{Z}]+", " "))
