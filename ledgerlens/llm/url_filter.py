"""URL filter: fixed host rules first, then path templates judged by labelled pages.

Per host, paths form a tree of their segments. Level by level, a segment stays a
branch of its own only if it is a word that recurs and its labelled pages differ
clearly from those of its siblings; all others are variable or alike and merge
into one wildcard branch. A leaf of that tree is a template. It is rejected when
its share of good labelled pages, smoothed towards the host's and all hosts'
share, is too low. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import join_measured, stored

LEVELS = 4
MIN_BRANCH_URLS = 5
MIN_DIFFERENCE = 2.0
PRIOR_WEIGHT = 5.0
MIN_PURITY = 0.4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ://."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Rule text and verdict of the longest (verdict, rule) that fits; null if none does.

    A rule such as ``example.net/en/`` fits its host and all subdomains where the
    path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for word, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(word)).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to distinct (host, path, urls, labelled, good) rows.

    ``urls``, ``labelled`` and ``good`` count the pages of the path, those with a
    label and those labelled good.
    """
    segment = lambda level: F.element_at("segments", level)
    tree = paths.withColumn("segments", F.split(F.regexp_replace("path", "^/|/$", ""), "/")).withColumn("template", F.lit(""))
    for level in range(1, LEVELS + 1):
        deep = F.size("segments") >= level
        word = deep & segment(level).rlike(r"^[^\d]{1,40}$")
        tree = tree.withColumn("part", F.when(word, segment(level)))
        counts = tree.where("part is not null").groupBy("host", "template", "part").agg(
            *(F.sum(c).alias(c) for c in ("urls", "labelled", "good"))
        )
        siblings = counts.groupBy("host", "template").agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
        own, pooled = (F.col("good") + 1) / (F.col("labelled") + 2), (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
        apart = F.abs(own - pooled) >= MIN_DIFFERENCE * F.sqrt(pooled * (1 - pooled) / (F.col("labelled") + 1))
        branches = stored(
            counts.join(siblings, ["host", "template"]).where(apart & (F.col("urls") >= MIN_BRANCH_URLS))
            .select("host", "template", "part", F.lit(True).alias("own_branch")),
            "url-branches",
        )
        step = F.when(F.col("own_branch"), F.col("part")).otherwise("*")
        tree = join_measured(tree, branches, ["host", "template", "part"], "left", 128).withColumn(
            "template", F.when(deep, F.concat("template", F.lit("/"), step)).otherwise(F.col("template"))
        ).drop("part", "own_branch")
    return tree.drop("segments")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               good_col: str = "good") -> DataFrame:
    """Verdict for every URL: that of the longest fitting rule, else of its path template.

    ``good_col`` is a BOOLEAN label, null for pages without one. Returns id,
    host, path, rule (null if none fits), verdict (allow or block), template and
    purity (the template's smoothed share of good pages). A null URL or one
    without :// has an empty host and path and is judged with others like it.
    Repeated rows are judged each. Other columns are not read.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(good_col).alias("good"))
    paths = stored(
        rows.groupBy("host", "path").agg(F.count("*").alias("urls"), F.count("good").alias("labelled"), F.count_if("good").alias("good")),
        "url-paths",
    )
    found = stored(path_templates(paths), "url-templates")
    total = found.agg(F.sum("good"), F.sum("labelled")).first()
    share = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    smoothed = lambda prior: (F.sum("good") + PRIOR_WEIGHT * prior) / (F.sum("labelled") + PRIOR_WEIGHT)
    hosts = found.groupBy("host").agg(smoothed(F.lit(share)).alias("host_share"))
    purity = stored(
        found.join(hosts, "host").groupBy("host", "template").agg(smoothed(F.first("host_share")).alias("purity")), "template-purity"
    )
    templates = stored(
        join_measured(found.select("host", "path", "template"), purity, ["host", "template"], "inner", 128), "judged-paths"
    )
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return join_measured(rows, templates, ["host", "path"], "left", 192).select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "template", "purity"
    )
