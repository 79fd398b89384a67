"""Judge URLs by explicit host and path rules, and by the path templates of their host elsewhere.

The paths of each host form a tree.  Level by level, a segment that few of the
pages below its parent share is variable and becomes the wildcard ``*``.
Branches of one host and shape whose blocked shares do not differ
statistically are merged.  URLs that a rule decides are the labelled examples:
a template is rejected when its smoothed share of blocked examples is high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.workspace import stored


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: A segment stays literal when it holds this share of its parent's pages, and so many pages.
LITERAL_SHARE = 0.05
LITERAL_PAGES = 5
#: Standard errors between the blocked shares of branches that are still similar.
SIMILAR_ERRORS = 2.0
#: Unlabelled templates count as this share blocked, with the weight of so many examples.
PRIOR_SHARE = 0.1
PRIOR_EXAMPLES = 5.0
REJECTED_SHARE = 0.8

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty for null and for text without ``://``."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the ``rule`` text and its ``verdict`` for the longest rule that fits; null where none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(F.lit(None), *(
        F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered))


def path_templates(examples: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``template`` with the example counts of each path.

    ``examples`` has a host, a path and whether it is ``blocked`` (null where unknown).
    The trees grow as deep as any branch has pages enough for a literal segment.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = stored(examples.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count("blocked").alias("n_examples"),
        F.count_if("blocked").alias("n_blocked")).withColumns({"segments": segments, "template": F.lit("")}), "url-paths")
    level = 0
    while True:
        deeper = paths.where(F.size("segments") > level).groupBy("host", "template").agg(F.sum("n_pages").alias("n"))
        if deeper.where(F.col("n") >= LITERAL_PAGES).isEmpty():
            break
        here = paths.withColumn("segment", F.get("segments", F.lit(level)))
        counts = here.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment").agg(F.sum("n_pages").alias("n"))
        parents = counts.groupBy("host", "template").agg(F.sum("n").alias("n_parent"))
        literal = counts.join(parents, ["host", "template"]).where(
            (F.col("n") >= LITERAL_PAGES) & (F.col("n") >= LITERAL_SHARE * F.col("n_parent")))
        literal = literal.select("host", "template", "segment", F.col("segment").alias("literal"))
        named = F.concat("template", F.lit("/"), F.coalesce("literal", F.lit("*")))
        paths = stored(here.join(literal, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(named)).drop("segment", "literal"), "url-paths")
        level += 1
    rest = F.greatest(F.size("segments") - level, F.lit(0))
    return paths.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), rest))).drop("segments")


def blocked_shares(paths: DataFrame) -> DataFrame:
    """Smoothed ``blocked_share`` of every ``host`` and ``template``, similar branches taken together.

    A branch without examples resembles none, so it keeps the share of unlabelled templates.
    """
    shape = F.regexp_replace("template", "[^/]+", "*").alias("shape")
    totals = [F.sum(c).alias(c) for c in ("n_examples", "n_blocked")]
    branches = paths.groupBy("host", "template", shape).agg(*totals)
    pooled = branches.groupBy("host", "shape").agg(F.try_divide(F.sum("n_blocked"), F.sum("n_examples")).alias("pooled"))
    error = F.sqrt(F.try_divide(F.col("pooled") * (1 - F.col("pooled")), F.col("n_examples")))
    similar = F.abs(F.try_divide("n_blocked", "n_examples") - F.col("pooled")) <= SIMILAR_ERRORS * error
    branches = branches.join(pooled, ["host", "shape"]).withColumn(
        # The sign keeps a template of wildcards only from joining the merged branches of its shape.
        "branch", F.when(similar, F.col("shape")).otherwise(F.concat(F.lit("="), "template")))
    merged = branches.groupBy("host", "branch").agg(*totals)
    share = (F.col("n_blocked") + PRIOR_SHARE * PRIOR_EXAMPLES) / (F.col("n_examples") + PRIOR_EXAMPLES)
    return branches.select("host", "template", "branch").join(
        merged.select("host", "branch", share.alias("blocked_share")), ["host", "branch"]).drop("branch")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` to every page.

    A page whose URL is null or has no ``://`` has an empty host and path and
    is judged like any other.  Existing columns of those names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "template", "blocked_share")
    found = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("template", "blocked_share")
    found = found.withColumn("verdict", longest_rule(F.col("host"), F.col("path"), rules)).withColumns(
        {"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})
    paths = path_templates(found.select("host", "path", (F.col("verdict") == "block").alias("blocked")))
    judged = paths.join(blocked_shares(paths), ["host", "template"]).select("host", "path", "template", "blocked_share")
    verdict = F.coalesce("verdict", F.when(F.col("blocked_share") >= REJECTED_SHARE, "block").otherwise("allow"))
    return found.join(judged, ["host", "path"]).withColumn("verdict", verdict).select(
        *(F.col(f"`{c}`") for c in pages.columns if c not in added), *added)
