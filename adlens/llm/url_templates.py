"""URL filter: listed rules, and path templates per host rejected by the purity of their labelled addresses."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

# A node with this many children has variable ones: those under this share of its addresses become wildcards.
VARIABLE_CHILDREN = 20
CONSTANT_SHARE = 0.05
# A branch joins its siblings if its share of blocked addresses lies within so many standard errors of theirs.
SIMILAR_ERRORS = 2.0
PRIOR_ADDRESSES = 10.0
REJECT_PURITY = 0.8

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: Sequence[tuple[str, str]], value) -> Column:
    """The value of the longest rule that fits ``host`` and ``path``."""
    result = F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, path = rule.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit("/" + path))
        result = F.when(fits, F.lit(value(verdict, rule))).otherwise(result)
    return result


def _shape(path: Column) -> Column:
    """The path with every segment that holds a digit as a wildcard."""
    return F.regexp_replace(path, r"[^/]*[0-9][^/]*", "*")


def path_templates(shapes: DataFrame) -> DataFrame:
    """Templates of a path tree per host, from rows ``host, shape, n, blocked, allowed`` (one per distinct shape).

    First, segments that are rare among many siblings become wildcards.  Then a branch whose share of blocked
    addresses does not differ from that of all its siblings together takes their common template.  Returns
    ``host, shape, template, purity``: the template's share of blocked among its labelled addresses, smoothed
    towards that of all addresses.
    """
    root = F.lit(0).cast("bigint")

    def descend(done: Column, segment: Column) -> Column:
        parent = F.coalesce(F.try_element_at(done, F.lit(-1))["node"], root)
        step = F.struct(parent.alias("parent"), segment.alias("segment"), F.xxhash64(parent, segment).alias("node"))
        return F.concat(done, F.array(step))

    nodes = F.aggregate(F.split("shape", "/"), F.array().cast("array<struct<parent: bigint, segment: string, node: bigint>>"), descend)
    steps = shapes.select("host", "shape", "n", F.posexplode(nodes).alias("depth", "step")).select("host", "shape", "n", "depth", "step.*")
    children = materialize(steps.groupBy("host", "parent", "segment").agg(F.sum("n").alias("n")), "url-children")
    parents = children.groupBy("host", "parent").agg(F.count("*").alias("children"), F.sum("n").alias("total"))
    variable = materialize(children.join(parents, ["host", "parent"]).where(
        f"children >= {VARIABLE_CHILDREN} AND n < {CONSTANT_SHARE} * total").select("host", "parent", "segment", F.lit(True).alias("varies")),
        "url-wildcards")
    segment = F.when(F.col("varies"), F.lit("*")).otherwise(F.col("segment"))
    named = steps.join(variable, ["host", "parent", "segment"], "left").groupBy("host", "shape").agg(
        F.array_sort(F.collect_list(F.struct("depth", segment.alias("segment")))).alias("steps"))
    named = materialize(shapes.join(named, ["host", "shape"]).withColumn("branch", F.array_join("steps.segment", "/")).drop("steps")
                        .withColumn("siblings", F.regexp_replace("branch", r"[^/*]+((?:/\*)*/?)$", "*$1")), "url-branches")

    def summed(key: str) -> DataFrame:
        return named.groupBy("host", key).agg(F.sum("n").alias(f"{key}_n"), F.sum("blocked").alias(f"{key}_blocked"))

    share = (F.col("siblings_blocked") + 0.5) / (F.col("siblings_n") + 1)
    error = F.sqrt(share * (1 - share) / F.col("branch_n"))
    similar = F.abs(F.col("branch_blocked") / F.col("branch_n") - share) <= SIMILAR_ERRORS * error + 0.5 / F.col("branch_n")
    merged = materialize(named.join(summed("branch"), ["host", "branch"]).join(summed("siblings"), ["host", "siblings"]).withColumn(
        "template", F.when(similar, F.col("siblings")).otherwise(F.col("branch"))), "url-templates")
    prior = F.coalesce((shapes.agg((F.sum("blocked") / F.greatest(F.sum(F.col("blocked") + F.col("allowed")), F.lit(1))))).scalar(), F.lit(0.0))
    blocked, labelled = F.sum("blocked"), F.sum(F.col("blocked") + F.col("allowed"))
    purity = merged.groupBy("host", "template").agg(blocked.alias("blocked"), labelled.alias("labelled")).select(
        "host", "template", ((F.col("blocked") + PRIOR_ADDRESSES * F.least(prior, F.lit(0.5))) / (F.col("labelled") + PRIOR_ADDRESSES)).alias("purity"))
    return merged.select("host", "shape", "template").join(purity, ["host", "template"])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge addresses by listed rules, and all others by the templates they share with those.

    ``rules`` are (verdict, domain and path) with the verdict ``block`` or ``allow``; a rule fits its domain and all
    subdomains if the path starts with its path, and the longest that fits decides.  Returns one row per row: the id,
    ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.  The addresses that rules decide are the labels
    from which templates are judged.  A NULL address, or one without ``://``, has an empty host and path.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    ruled = urls.withColumn("rule", _by_rule(rules, lambda verdict, rule: rule)).withColumn(
        "ruled", _by_rule(rules, lambda verdict, rule: verdict)).withColumn("shape", _shape(F.col("path")))
    shapes = materialize(ruled.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"),
                                                           F.count_if(F.col("ruled") == "allow").alias("allowed")), "url-shapes")
    templates = materialize(path_templates(shapes), "url-purity")
    judged = F.when(F.col("purity") >= REJECT_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(templates, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"), RULES)
