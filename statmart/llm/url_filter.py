"""URL filtering against allow and block rules for hosts, subdomains and path prefixes.

Like browsers' lists of unsafe sites, a URL is expanded into all expressions that a rule
could be written as. They meet the rules in an equi-join on a short hash; the full digest
then confirms a match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import cut_lineage, read_table

DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# What happens to a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def filter_urls(pages: DataFrame, rules: DataFrame, keep: Sequence[str], url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """The ``keep`` columns of each page with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``) and ``rule``: a host, with
    its subdomains, and the start of a path, such as ``example.org/en/``. The longest fitting
    rule wins; if the same rule is both allowed and blocked, it blocks, and of two rules of
    the same length the later one in code point order wins. A URL that is NULL or has no
    host fits no rule. Each distinct URL is judged once, whatever the number of its pages.
    """
    rules = rules.where(F.col("rule").contains("/")).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    # The rules' numbers of labels and lengths of paths say which ends of a host and starts of a path can match at all.
    host = F.substring_index("rule", "/", 1)
    sizes = rules.select(F.size(F.split(host, r"\.")), F.length("rule") - F.length(host)).distinct().collect()
    labels, lengths = (sorted(set(side)) for side in zip(*sizes, strict=True)) if sizes else ([], [])
    source = pages.select(*keep, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    urls = source.select("host", "path").where((F.col("host") != "") & F.col("path").startswith("/")).distinct()
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in labels]).cast("array<string>"))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    prefixes = F.transform(starts, lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = urls.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
    wanted = expanded.select("host", "path", _digest(F.concat("suffix", "prefix")).alias("digest")).withColumn("short", _short(F.col("digest")))
    listed = rules.withColumn("rule_digest", _digest(F.col("rule"))).withColumn("rule_short", _short(F.col("rule_digest")))
    found = wanted.join(listed, (F.col("short") == F.col("rule_short")) & (F.col("digest") == F.col("rule_digest")))
    best = found.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    # Kept apart so that the join below can split a URL that very many pages share.
    best = cut_lineage(best.select(F.col("host").alias("__host"), F.col("path").alias("__path"), "best.rule", "best.verdict"))
    judged = source.join(best, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    return judged.select(*keep, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(list(DEFAULT_RULES), "verdict string, rule string")
    return filter_urls(read_table(spark, location, "pages"), rules, ["page_id"])
