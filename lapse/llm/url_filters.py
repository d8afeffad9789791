"""Allow or block pages by their addresses: rules first, else what is known of pages built alike.

The paths of a host form a tree of segments.  Going down from the root, a segment
becomes a wildcard if it is a number or another identifier, or if most of what lies
below it goes on as it does below other segments of the same place: user names
lead to like pages, sections of a site do not.  Only distinct addresses and their
shares count, so it makes no difference how many pages have an address.

What is left are path templates.  One is blocked if most of its addresses with a
known verdict are, after adding a few made-up ones that are mostly allowed.  Where
segments were merged, each of their values has one voice, so one blocked section
never takes its siblings with it; and a value with known addresses of its own is
judged by these first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.storage import keep, read_table

#: Verdict, host, and beginning of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Segments between slashes that are identifiers: numbers and dates, or long hexadecimal ones.
IDENTIFIER = r"(?<=/)(?:[0-9._-]+|(?=[^/]*[0-9])[0-9A-Fa-f-]{8,})(?=/|\z)"
#: Made-up addresses added to each count, and the share of them that is blocked.
ADDED, ADDED_BLOCKED = 4.0, 0.2
BLOCKED_FROM = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits a host or its parent domains and the path; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name = F.when(fits, F.lit(domain + start)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def alike_branches(addresses: DataFrame) -> DataFrame:
    """Which segments lead to like subtrees, for addresses at ``host``, ``template`` that go on with ``segment``, then ``next``.

    Returns each branch (``host``, ``template``, ``segment``) with ``alike``, true if at least half
    of its addresses go on as some other branch does, and ``alone``, true if it is a single address.
    Identifiers can follow on anything, so going on with one is no likeness.
    """
    ways = addresses.groupBy("host", "template", "segment", "next").agg(F.count("*").alias("n"))
    shared = ways.groupBy("host", "template", "next").agg(((F.count("*") > 1) & ~F.col("next").isin("", "*")).alias("shared"))
    alike = 2 * F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)) >= F.sum("n")
    branches = ways.join(shared, ["host", "template", "next"]).groupBy("host", "template", "segment")
    return branches.agg(alike.alias("alike"), (F.sum("n") == 1).alias("alone"))


def path_templates(addresses: DataFrame) -> DataFrame:
    """The template of each distinct ``host`` and ``path``, and the values (``merged``) of segments that became wildcards by likeness.

    The page's own name is always a wildcard.  The tree is built level by level
    until no two addresses are left that share a branch; each level is written to
    the shared folder.
    """
    path = F.regexp_replace(F.regexp_replace("path", IDENTIFIER, "*"), r"(?<=/\*)/\z", "")
    parts = F.split(path, "/")
    level = addresses.select(
        "host", "path", F.lit("").alias("template"), F.array().cast("array<string>").alias("merged"), F.slice(parts, 2, F.size(parts)).alias("rest")
    )
    done = []
    while True:
        level = keep(level, "path-templates")
        ended = F.concat("template", F.when(F.size("rest") > 0, "/*").otherwise(""))
        done.append(level.where(F.size("rest") < 2).select("host", "path", ended.alias("template"), "merged"))
        level = level.where(F.size("rest") > 1)
        if level.isEmpty():
            return reduce(DataFrame.unionAll, done)
        level = level.withColumns({"segment": F.col("rest")[0], "next": F.col("rest")[1]})
        level = level.join(alike_branches(level), ["host", "template", "segment"])
        merges = F.col("alike") & (F.col("segment") != "*")
        # Below a branch of its own, an address has nothing left to be compared with.
        rest = F.when(F.col("alone") & ~F.col("alike"), F.array(F.lit("*"))).otherwise(F.slice("rest", 2, F.size("rest")))
        level = level.select(
            "host",
            "path",
            F.concat("template", F.lit("/"), F.when(merges, "*").otherwise(F.col("segment"))).alias("template"),
            F.when(merges, F.array_append("merged", F.col("segment"))).otherwise(F.col("merged")).alias("merged"),
            rest.alias("rest"),
        )


def smoothed(blocked: Column, known: Column, expected: Column) -> Column:
    """Share of blocked among known addresses, after adding made-up ones of which the share ``expected`` is blocked."""
    return (blocked + ADDED * expected) / (known + ADDED)


def blocked_templates(known: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity`` of templates to block, from distinct addresses with ``blocked`` 0 or 1.

    Of several merged places in a template, the one with the least evidence decides.
    """
    voices = F.when(F.size("merged") > 0, F.col("merged")).otherwise(F.array("path"))
    each = known.select("host", "template", "blocked", F.posexplode(voices).alias("place", "value"))
    each = each.groupBy("host", "template", "place", "value").agg(F.avg("blocked").alias("blocked"))
    places = each.groupBy("host", "template", "place").agg(smoothed(F.sum("blocked"), F.count("*"), F.lit(ADDED_BLOCKED)).alias("purity"))
    return places.groupBy("host", "template").agg(F.min("purity").alias("purity")).where(F.col("purity") >= BLOCKED_FROM)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict on every page's ``url``: that of the longest rule that fits, else that of its path template.

    ``rules`` are (``allow`` or ``block``, host, beginning of the path); their
    verdicts are also what templates are judged by.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``template``.

    Every row has one result row, repeated ones and those with a null id too.  A url
    that is null, empty or without ``://`` has an empty host and path and is allowed.
    Other columns of ``pages`` are not used, whatever their names.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    templates = keep(path_templates(found.select("host", "path").distinct()), "path-templates")
    known = templates.withColumn("blocked", (decision == "block").cast("int")).where("blocked IS NOT NULL")
    own = known.groupBy("host", "template", "merged").agg(F.sum("blocked").alias("blocked"), F.count("*").alias("known"))
    judged = templates.join(blocked_templates(known), ["host", "template"], "left").join(own, ["host", "template", "merged"], "left")
    none = F.lit(0)
    purity = smoothed(F.coalesce("blocked", none), F.coalesce("known", none), F.coalesce("purity", F.lit(ADDED_BLOCKED)))
    learned = F.when(purity >= BLOCKED_FROM, "block").otherwise("allow")
    judged = judged.select("host", "path", "template", rule.alias("rule"), F.coalesce(decision, learned).alias("verdict"))
    return found.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "template")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
