"""URL verdicts from a list of rules and, where no rule fits, from a tree of path templates.

Each host's paths form a tree of templates: segments that vary, because they hold digits or
because too many different ones stand at one place, become ``*``. Labelled pages tell how pure
a template is. A branch whose purity doesn't differ from its parent's beyond chance is merged
with it and takes the parent's figures; the others keep their own, smoothed towards the
corpus. Templates below half purity are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturecast.session import new_run_dir, store

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Different segments at one place of a path before they become a wildcard.
MOST_BRANCHES = 50
SMOOTHING = 10.0
CHANCE = 1.96  # standard errors
LEAST_PURITY = 0.5


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path start, like ``example.net/en/``) that fits columns host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # a longer rule is asked first
        domain, _, start = rule.partition("/")
        fits = ((F.col("host") == domain) | F.col("host").endswith(f".{domain}")) & F.col("path").startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def shape(path: Column) -> Column:
    """The segments of a path, those with digits as ``*``."""
    return F.array_remove(F.transform(F.split(path, "/"), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "")


def template_tree(labelled: DataFrame) -> DataFrame:
    """``template`` and ``purity`` of every host and shape, from rows with host, shape and ``good`` (true, false or null).

    Pages are counted by host and shape once. From the host down, each level of that small table
    is stored and read by the next, until no template with labelled pages has longer paths.
    """
    spark = labelled.sparkSession
    counted = labelled.groupBy("host", "shape").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    tree = store(counted.withColumns({"template": F.lit(""), "purity": F.lit(None).cast("double")}), new_run_dir(spark, "url-shapes"))
    total = tree.agg(F.sum("n"), F.sum("good")).first()
    prior = (total[1] or 0) / total[0] if total[0] else 1.0
    place, level, done = ["host", "template"], 0, []
    while True:
        sums = tree.groupBy(*place).agg(F.sum("n").alias("_n"), F.sum("good").alias("_good"))
        # A branch keeps its own figures only if they differ from those above beyond chance.
        own = (F.col("_good") + SMOOTHING * prior) / (F.col("_n") + SMOOTHING)
        error = F.sqrt(F.col("purity") * (1 - F.col("purity")) / F.col("_n"))
        apart = F.col("purity").isNull() | ((F.col("_n") > 0) & (F.abs(F.col("_good") / F.col("_n") - F.col("purity")) > CHANCE * error))
        judged = tree.join(sums, place).withColumn("purity", F.when(apart, own).otherwise(F.col("purity")))
        judged = store(judged, new_run_dir(spark, "url-templates"))
        goes_on = (F.col("_n") > 0) & (F.size("shape") > level)
        done.append(judged.filter(~goes_on).select("host", "shape", "template", "purity"))
        rest = judged.filter(goes_on).drop("_n", "_good").withColumn("_segment", F.get("shape", F.lit(level)))
        if rest.isEmpty():
            return reduce(DataFrame.union, done)
        many = rest.groupBy(*place).agg(F.count_distinct("_segment").alias("_branches")).filter(F.col("_branches") > MOST_BRANCHES)
        segment = F.when(F.col("_branches").isNotNull(), "*").otherwise(F.col("_segment"))
        tree = rest.join(many, place, "left").withColumn("template", F.concat("template", F.lit("/"), segment)).drop("_segment", "_branches")
        level += 1


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add host, path, rule, template, purity and verdict (allow or block) to pages with columns url and good.

    ``good`` is a page's label, null for most. ``rules`` maps a host and path start to its
    verdict; the longest fitting one decides. A url that is null or without ``://`` has an
    empty host and path and is judged with the others of that kind. Repeated rows count each;
    columns of ``pages`` with the names of results are replaced.
    """
    pages = pages.drop("host", "path", "rule", "template", "purity", "verdict")
    parted = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    parted = parted.withColumn("_shape", shape(F.col("path")))
    found = template_tree(parted.select("host", F.col("_shape").alias("shape"), "good")).withColumnRenamed("shape", "_shape")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return (
        parted.join(found, ["host", "_shape"])
        .withColumn("rule", fitting_rule(rules))
        .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")))
        .select(*pages.columns, "host", "path", "rule", "template", "purity", "verdict")
    )
