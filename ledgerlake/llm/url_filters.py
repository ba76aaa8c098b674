"""Judging urls by rules for hosts and by learned path templates.

Rules name a host, with all its subdomains, and the start of a path; the
longest one that fits decides.  All other urls are judged by a tree of path
templates for each host:

* a path segment that few of the host's urls have at its place, for all the
  different ones there are, is variable and becomes a wildcard, so that
  ``/en/4711`` and ``/en/4712`` share ``/en/*``;
* sibling branches, which differ only in their last fixed segment, are merged
  where their shares of unwanted urls don't differ significantly from what
  they have together;
* a template is rejected if its share of unwanted urls among the labelled
  ones, smoothed towards the share of all urls, is high.

Templates are found for distinct paths only.  Fixed segments are joined by host,
place and segment, so no task holds all of a host's urls or segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fixed segment is that of at least so many of a host's urls, and of more than
#: the square root of the number of different segments at its place.  So a section
#: stays fixed however small its share of a large host is, and numbers never do.
FIXED_COUNT = 3
#: Standard errors by which a branch must differ from its siblings to stand alone.
DIFFERENT = 2.0
SMOOTHING = 1.0
REJECTED_PURITY = 0.75
#: Words that mark a url as unwanted where no better labels are at hand.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "porn", "spam", "warez", "xxx")


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str  # allow or block


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct of the longest fitting rule's ``rule`` and ``verdict``, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(
            fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        ).otherwise(found)
    return found


def looks_unwanted(host: Column, path: Column, words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Whether one of the words stands alone in the host or path."""
    return F.concat(host, path).rlike(rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])")


def with_templates(paths: DataFrame) -> DataFrame:
    """Adds ``template``, an array of segments with NULL for variable ones, to
    distinct ``host`` and ``path`` with ``n``, the number of their urls."""
    segments = F.array_remove(F.split("path", "/"), "")
    places = paths.select("host", "path", "n", F.posexplode_outer(segments).alias("at", "segment"))
    counts = places.where("at IS NOT NULL").groupBy("host", "at", "segment").agg(F.sum("n").alias("urls"))
    siblings = counts.groupBy("host", "at").agg(F.count("*").alias("siblings"))
    frequent = counts.where(F.col("urls") >= FIXED_COUNT).join(siblings, ["host", "at"])
    fixed = frequent.where("urls * urls > siblings").select("host", "at", "segment", F.lit(True).alias("fixed"))
    segment = F.struct("at", F.when(F.col("fixed"), F.col("segment")).alias("segment"))
    templates = places.join(fixed, ["host", "at", "segment"], "left").groupBy("host", "path").agg(
        F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), segment)))["segment"].alias("template")
    )
    return paths.join(templates, ["host", "path"])


def rejected_templates(paths: DataFrame) -> DataFrame:
    """``host`` and ``template`` of those to reject, from rows with ``host``,
    ``template`` and how many of their urls are ``labelled`` and ``unwanted``."""
    leaves = paths.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("unwanted").alias("bad"))
    last_fixed = F.array_max(F.transform("template", lambda s, at: F.when(s.isNotNull(), at)))
    branch = F.transform("template", lambda s, at: F.when(at != F.col("last"), s))
    leaves = leaves.withColumn("last", last_fixed).withColumn("branch", F.coalesce(branch, "template")).drop("last")
    together = leaves.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    overall = leaves.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0)).alias("prior")).first()["prior"]
    share = F.try_divide("all_bad", "all_n")
    gap = F.abs(F.try_divide("bad", "n") - share)
    error = F.sqrt(share * (1 - share) * F.try_divide(F.lit(1.0), "n"))
    similar = F.coalesce(gap <= DIFFERENT * error, F.lit(True))
    purity = lambda bad, n: (F.col(bad) + SMOOTHING * overall) / (F.col(n) + SMOOTHING)
    return (
        leaves.join(together, ["host", "branch"])
        .where(F.when(similar, purity("all_bad", "all_n")).otherwise(purity("bad", "n")) >= REJECTED_PURITY)
        .select("host", "template")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unwanted: Column | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Per row: ``id_col``, ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``: ``allow`` or ``block``, by the rule or else the templates.

    ``unwanted`` labels the rows of ``pages``, NULL where unknown; without it,
    urls are labelled by UNWANTED_WORDS.  A NULL url, or one without ``://``,
    has an empty host and path.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = pages.select(
        F.col(id_col).alias("id"),
        host.alias("host"),
        path.alias("path"),
        (looks_unwanted(host, path) if unwanted is None else unwanted).alias("unwanted"),
    )
    paths = urls.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("unwanted").alias("labelled"), F.count_if("unwanted").alias("unwanted")
    )
    placed = with_templates(paths)
    rejected = placed.join(rejected_templates(placed), ["host", "template"], "left_semi")
    marked = urls.join(rejected.select("host", "path", F.lit(True).alias("rejected")), ["host", "path"], "left")
    judged = marked.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    by_template = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_template).alias("verdict"),
    )
