"""URL filtering by written rules and, where none fits, by path templates learned from them.

A template tree is grown for every host, one path segment at a time. Labelled branches whose
share of blocked pages does not differ significantly from their siblings' become the wildcard
`*`. Branches without a label take no part in it: a named section is not judged by others, so
it stays as it is or, with few pages, becomes `?`. Only ids stand for each other: segments that
are alike but for their numbers share a template, such as `item#`, once enough of them have
labels. A template grows until no segment is left or all its pages are alike: blocked by rules,
allowed by rules, or without a label. The pages that a rule decides are the labels; a template is blocked when it has enough
labelled pages on its own host and most of them are blocked. Other hosts' labels say nothing
about it. Everything runs as DataFrame operations on counts by host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.saved import saved

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
LEAST_PAGES = 5
LEAST_LABELLED = 5
SIMILAR_Z = 1.96
SMOOTHING = 5.0
ID = "(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{8,}|[0-9]+"
URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
COUNTS = ("pages", "labelled", "blocked")


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?` or `#`, with A-Z folded; empty without one."""
    host = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part after the host up to `?` or `#`; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule `host/path` that covers the host or a parent domain and starts the path."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, _, start = rule.partition("/")
        covered = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(covered & F.startswith(path, F.lit("/" + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _sums() -> list[Column]:
    return [F.sum(x).alias(x) for x in COUNTS]


def _grow(shapes: DataFrame) -> DataFrame:
    """Extend every template by one segment, kept or generalised, level by level."""
    shapes = saved(shapes.withColumn("template", F.lit("")).withColumn("used", F.lit(0)))
    depth = 0
    while not shapes.where((F.col("used") == depth) & (F.size("segments") > depth)).isEmpty():
        segment = F.get("segments", F.lit(depth))
        branches = shapes.withColumn("segment", segment).groupBy("host", "template", "segment").agg(*_sums())
        alike = F.regexp_replace("segment", ID, "#")
        branches = branches.withColumn("alike", F.when(F.col("segment").isNull(), "/").when(alike != F.col("segment"), alike).otherwise(""))
        nodes = branches.groupBy("host", "template", "alike").agg(
            F.count_if(F.col("labelled") > 0).alias("known"), *(F.sum(x).alias(f"all_{x}") for x in COUNTS)
        )
        mixed = nodes.groupBy("host", "template").agg(*(F.sum(f"all_{x}").alias(x) for x in COUNTS))
        mixed = mixed.where("greatest(pages - labelled, labelled - blocked, blocked) < pages")
        nodes = nodes.join(mixed, ["host", "template"], "left_semi")
        others = F.expr("nullif(all_labelled - labelled, 0)")
        rate = F.expr("all_blocked / nullif(all_labelled, 0)")
        own = F.expr("nullif(labelled, 0)")
        gap = F.col("blocked") / own - F.expr("all_blocked - blocked") / others
        spread = F.sqrt(rate * (1 - rate) * (1 / own + 1 / others))
        differs = (F.col("labelled") > 0) & (others.isNull() | (F.abs(gap) > SIMILAR_Z * spread))
        ids = (F.col("alike") != "") & (F.col("known") >= LEAST_LABELLED)
        name = (
            F.when(differs, F.col("segment"))
            .when(ids, F.col("alike"))
            .when(F.col("labelled") > 0, "*")
            .when(F.col("pages") >= LEAST_PAGES, F.col("segment"))
            .otherwise("?")
        )
        named = branches.join(nodes, ["host", "template", "alike"]).select("host", "template", "segment", name.alias("name"))
        grown = shapes.withColumn("segment", segment).join(named, ["host", "template", "segment"], "left")
        longer = F.concat("template", F.lit("/"), "name")
        grown = grown.withColumn("template", F.coalesce(longer, "template"))
        grown = grown.withColumn("used", F.col("used") + F.when(F.col("name").isNull(), 0).otherwise(1))
        shapes = saved(grown.drop("segment", "name"))
        depth += 1
    more = F.when(F.size("segments") > F.col("used"), "/**").otherwise("")
    return shapes.withColumn("template", F.concat("template", more))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block each url: page_id, host, path, rule, verdict, template and purity.

    `rules` are pairs of `host/path` and `allow` or `block`; the longest that fits decides, and
    `rule` names it. Without one, `verdict` comes from the host's template, whose `purity` is
    the share of blocked pages among its labelled ones, smoothed towards one half. Templates
    with fewer than `LEAST_LABELLED` labelled pages are allowed.

    Null urls and urls without `://` have an empty host and path and share one template.
    Repeated rows are judged alike.
    """
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule)) if rules else F.create_map().cast("map<string,string>")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("decided", F.when(F.col("rule").isNotNull(), F.element_at(verdicts, F.col("rule"))))
    shapes = urls.groupBy("host", "path").agg(
        F.count("*").alias("pages"),
        F.count("decided").alias("labelled"),
        F.count_if(F.col("decided") == "block").alias("blocked"),
    )
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    shapes = _grow(shapes.withColumn("segments", segments))
    purity = (F.col("blocked") + SMOOTHING / 2) / (F.col("labelled") + SMOOTHING)
    bad = (F.col("labelled") >= LEAST_LABELLED) & (purity > 0.5)
    judged = shapes.groupBy("host", "template").agg(*_sums()).select(
        "host", "template", purity.alias("purity"), F.when(bad, "block").otherwise("allow").alias("learned")
    )
    by_path = shapes.select("host", "path", "template").join(judged, ["host", "template"])
    return urls.join(by_path, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "learned").alias("verdict"), "template", "purity"
    )


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
