"""URL filtering by path templates, with DataFrame operations only.

Each host has a tree of path segments. A segment with few URLs of its own is variable and becomes a
wildcard, mostly among siblings that are as rare; one with enough URLs stays, however large its host. A branch whose share of blocked URLs doesn't differ from its siblings' beyond
chance is merged into the wildcard as well. What is left are templates such as `/en/*`. A template
is rejected if most of its labelled URLs are blocked; with few labels, the same template on all
hosts, and then all URLs, fill in. Where a section of a host, its first segment, fell into a wildcard, what
is known about sections of that name on all hosts comes before the wildcard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailygrid.llm.tables import saved

DEPTH, LEAST_SHARE, LEAST_URLS, ENOUGH_URLS, DIFFERENT, PRIOR_URLS = 3, 0.02, 3, 100, 2.0, 5.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path. Both are empty for null and where no :// is."""
    after = F.substr(url, F.instr(url, "://") + 3)
    rest = F.when(F.instr(url, "://") > 0, after).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (name, verdict) for a URL, or null. A rule holds for its host and all subdomains."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    choice = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule_host, rule_path, verdict in reversed(ordered):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def judged(pages: DataFrame, rules: Sequence[Rule], depth: int = DEPTH) -> DataFrame:
    """page_id, host, path, rule, template, blocked_share and verdict for every row (page_id, url).

    `rules` is a short list of (host, path, "allow" or "block"). It decides where it applies, and
    labels the URLs that templates are judged by; without any label all templates pass. Segments
    after the first `depth` are one variable segment. Null URLs belong to the empty template of the
    empty host.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    rows = rows.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.select("*", F.slice(segments, 1, depth).alias("segments"), (F.size(segments) > depth).alias("deeper"))

    # URLs that agree in all this are counted together from here on.
    tree = rows.groupBy("host", "segments", "deeper").agg(
        F.count("*").alias("urls"), F.count("found").alias("labelled"), F.count_if(F.col("found.verdict") == "block").alias("blocked")
    )
    tree = saved(tree.withColumn("template", F.lit("")), "urls")
    sums = [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        branches = tree.where(segment.isNotNull()).groupBy("host", "template", segment.alias("segment")).agg(*sums)
        rare = F.count_if(F.col("urls") < LEAST_URLS) / F.count("*")
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("urls", "labelled", "blocked")], rare.alias("rare"))
        others, other_blocked = F.col("all_labelled") - F.col("labelled"), F.col("all_blocked") - F.col("blocked")
        share = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
        gap = F.abs((F.col("blocked") + share) / (F.col("labelled") + 1) - (other_blocked + share) / (others + 1))
        noise = F.sqrt(share * (1 - share) * (1 / (F.col("labelled") + 1) + 1 / (others + 1)))
        common = (F.col("urls") >= LEAST_SHARE * F.col("all_urls")) | (F.col("rare") <= 0.5)
        steady = (F.col("urls") >= ENOUGH_URLS) | (F.col("urls") >= LEAST_URLS) & common
        alike = (F.col("labelled") > 0) & (others > 0) & (gap < DIFFERENT * noise)
        kept = branches.join(parents, ["host", "template"]).where(steady & ~alike).select("host", "template", "segment", F.lit(True).alias("own"))
        kept = saved(kept, "branches")  # both sides of the join are stored, so Spark can split a large host
        tree = tree.withColumn("segment", segment).join(kept, ["host", "template", "segment"], "left")
        name = F.when(F.col("segment").isNull(), "").when(F.col("own"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        tree = saved(tree.withColumn("template", F.concat("template", name)).drop("segment", "own"), "urls")
    tree = tree.withColumn("template", F.concat("template", F.when(F.col("deeper"), "/**").otherwise("")))

    own = tree.groupBy("host", "template").agg(*sums)
    shared = own.groupBy("template").agg(F.sum("labelled").alias("shared_labelled"), F.sum("blocked").alias("shared_blocked"))
    total = own.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0)).alias("rate")).first()["rate"]
    backed = (F.col("shared_blocked") + PRIOR_URLS * total) / (F.col("shared_labelled") + PRIOR_URLS)
    purity = (F.col("blocked") + PRIOR_URLS * backed) / (F.col("labelled") + PRIOR_URLS)
    templates = saved(own.join(shared, "template").select("host", "template", purity.alias("blocked_share")), "template_shares")
    tree = tree.join(templates, ["host", "template"]).withColumn("section", F.get("segments", F.lit(0)))
    sections = tree.where("labelled > 0").groupBy("section").agg(F.sum("labelled").alias("section_labelled"), F.sum("blocked").alias("section_blocked"))
    sections = saved(sections, "sections")  # stored, so Spark knows its size and needn't gather a common section in one task
    by_name = (F.col("section_blocked") + PRIOR_URLS * F.col("blocked_share")) / (F.col("section_labelled") + PRIOR_URLS)
    share = F.when(F.startswith("template", F.lit("/*")), F.coalesce(by_name, "blocked_share")).otherwise(F.col("blocked_share"))
    judged_paths = tree.join(sections, "section", "left").select("host", "segments", "deeper", "template", share.alias("blocked_share"))
    judged_paths = saved(judged_paths, "templates")
    by_method = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return rows.join(judged_paths, ["host", "segments", "deeper"], "left").select(
        "page_id", "host", "path", F.col("found.name").alias("rule"), "template", "blocked_share", F.coalesce("found.verdict", by_method).alias("verdict")
    )
