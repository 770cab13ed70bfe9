"""URL verdicts from fixed rules and from a tree of path templates.

Pages of one host follow templates such as ``/en/*`` or ``/shop/*/reviews``. Going down
the path, a segment that varies freely becomes a wildcard, and so do named branches
whose share of bad pages does not differ from the other branches'. What remains are
templates that matter, and one is blocked when its smoothed share of bad pages is high.

The tree is built on counts for each distinct path shape, which are aggregated before
anything is shuffled; pages are joined with their template once, at the end.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.storage import checkpointed

DEPTH = 4
#: Segments that vary by nature: numbers, dates, long hexadecimal or mixed ids, with or without a file ending.
VARIABLE = r"^(\d[\d._-]*|[0-9a-fA-F-]{16,}|\S*\d{4,}\S*)(\.[a-z]{2,5})?$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, both empty for a null or relative URL."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); the rules are a short fixed list."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, below = rule.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _shape(path: Column) -> Column:
    """The path's first segments, with those that vary by nature as wildcards."""
    parts = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, DEPTH)
    return F.transform(parts, lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))


def path_templates(shapes: DataFrame, most_branches: int = 50, z: float = 2.0) -> DataFrame:
    """Adds ``template`` to rows of (host, shape, n, n_labelled, n_bad), one row for each shape of a host.

    A level with more than ``most_branches`` names under one parent is variable. A name
    keeps a branch of its own only if its share of bad pages differs from its
    siblings' by more than ``z`` standard errors.
    """
    rows = shapes.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        rows = rows.withColumn("name", F.get("shape", F.lit(level)))
        branches = rows.where("name is not null").groupBy("host", "template", "name").agg(F.sum("n_labelled").alias("n"), F.sum("n_bad").alias("bad"))
        parents = branches.groupBy("host", "template").agg(F.count(F.lit(1)).alias("names"), F.sum("n").alias("all"), F.sum("bad").alias("all_bad"))
        others = F.col("all") - F.col("n")
        share, rest = F.try_divide("bad", "n"), F.try_divide(F.col("all_bad") - F.col("bad"), others)
        pooled = F.try_divide("all_bad", "all")
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), others)))
        own = F.coalesce((F.col("names") <= most_branches) & (F.abs(share - rest) > z * error), F.lit(False))
        chosen = branches.join(parents, ["host", "template"]).select("host", "template", "name", F.when(own, F.col("name")).otherwise("*").alias("step"))
        rows = rows.join(chosen, ["host", "template", "name"], "left").withColumn(
            "template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "step"), F.lit("")))
        )
        # Without this cut the plan would double with each level.
        rows = checkpointed(rows.drop("step"))
    return rows.drop("name")


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], block_percent: int = 60, prior_weight: int = 10
) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) for every page.

    ``labels`` has (page_id, bad) for some pages. The longest fitting rule decides;
    else a page is blocked when its template's share of bad pages reaches
    ``block_percent``, counting ``prior_weight`` more pages of the usual share.
    Templates without labelled pages are allowed, and so are null URLs and those
    without a host. Pages that repeat an id stay as they are; a page with several
    labels is bad if any of them says so; null labels don't count.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumns({"shape": _shape(F.col("path")), "fixed": first_rule(F.col("host"), F.col("path"), rules)})
    known = labels.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    shapes = checkpointed(
        rows.select("page_id", "host", "shape")
        .join(known, "page_id", "left")
        .groupBy("host", "shape")
        .agg(F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad"))
    )
    trees = path_templates(shapes)
    usual = shapes.agg(F.coalesce(F.try_divide(F.sum("n_bad"), F.sum("n_labelled")), F.lit(0.0)).alias("usual"))
    purity = (
        trees.groupBy("host", "template")
        .agg(F.sum("n_labelled").alias("n"), F.sum("n_bad").alias("bad"))
        .join(F.broadcast(usual))
        .select("host", "template", ((F.col("bad") + prior_weight * F.col("usual")) * 100 >= block_percent * (F.col("n") + prior_weight)).alias("reject"))
    )
    judged = trees.select("host", "shape", "template").join(purity, ["host", "template"])
    return rows.join(judged, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("reject") & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"),
        "template",
    )
