"""Text cleaning as native Column expressions (no Python UDFs).

Spark's plain ``trim`` only strips the ASCII space and ``\\s`` in Java regexes also
matches a vertical tab, so both are spelled out here to keep one meaning of
"space" across the pipeline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.domain import ACCENT_FOLDS

# Unicode space separators (category Zs), the no-break space included. Tabs and
# newlines are not spaces for trimming purposes.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)

# ASCII whitespace as a regex class: space, tab, newline, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def replace_first(c: Column | str, target: str, replacement: str) -> Column:
    """Replace only the first occurrence of a literal substring."""
    t = re.escape(target)
    r = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), f"(?s)^(.*?){t}", f"$1{r}")


def normalize_text(c: Column | str, replace_all: bool = False) -> Column:
    """Normalize free text for exact matching against an alias table.

    In order: trim, collapse whitespace runs to one space, lower case, drop leading
    asterisks and the whitespace after them, then fold accents (á é í ó ú ü to
    a e i o u u, ñ to ni). By default only the first occurrence of each accented
    letter is folded; ``replace_all`` folds every occurrence.
    """
    s = trim_spaces(c)
    s = F.regexp_replace(s, ASCII_WHITESPACE + "+", " ")
    s = F.lower(s)
    s = F.regexp_replace(s, "^\\*+" + ASCII_WHITESPACE + "*", "")
    for accented, plain in ACCENT_FOLDS:
        s = F.regexp_replace(s, accented, plain) if replace_all else replace_first(s, accented, plain)
    return s


def short_name(c: Column | str, stops: str = "(:") -> Column:
    """Trimmed text before the first stop character; '' when the text starts with one."""
    cls = re.escape(stops)
    return trim_spaces(F.regexp_extract(_col(c), f"^([^{cls}]+)", 1))


def unit_in_parentheses(c: Column | str) -> Column:
    """Trimmed content of the first non-empty parentheses, NULL when absent or blank."""
    return F.nullif(trim_spaces(F.regexp_extract(_col(c), "\\(([^)]+)\\)", 1)), F.lit(""))


def contains_ignore_case(c: Column | str, text: str) -> Column:
    """Substring test on Unicode lower case of both sides; NULL never matches."""
    return F.coalesce(F.lower(_col(c)).contains(F.lower(F.lit(text))), F.lit(False))
