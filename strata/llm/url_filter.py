"""URL filtering by explicit rules and, where none applies, by learned path templates.

Every host has a tree of path segments. Segments that vary from page to page (numbers, hex ids, or rare values
among many) become wildcards. Sibling templates whose share of bad pages does not differ
statistically are merged. A template is rejected if its share of bad pages among the labelled
ones is high. It is smoothed towards the share of all hosts named with the same bad word, or of all
pages where the host has none, so that small bad hosts are rejected, too.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

LEVELS = ("s1", "s2", "s3", "s4", "rest")  # the last holds all deeper segments together

# (host, path, verdict): a rule holds for its host and all subdomains, for paths that start so.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Words in a host name that mark its pages as bad examples.
BAD_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")
_BAD_HOST = r"(^|[.-])(" + "|".join(BAD_HOST_WORDS) + r")([.-]|$)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, said in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, said).otherwise(verdict)
    return name, verdict


def _segments(path: Column) -> dict[str, Column]:
    """The path by ``LEVELS``, with ``*`` for each segment that is an id by its form; levels past the end are empty."""
    named = lambda part: F.when(part.rlike(r"\A[0-9a-fA-F-]*[0-9][0-9a-fA-F-]*(\.\w+)?\z"), "*").otherwise(part)
    parts = F.split(path, "/")  # the first is what stands before the leading slash
    single = {name: F.coalesce(named(F.get(parts, F.lit(k))), F.lit("")) for k, name in enumerate(LEVELS[:-1], 1)}
    return single | {LEVELS[-1]: F.array_join(F.transform(F.slice(parts, len(LEVELS) + 1, F.greatest(F.size(parts), F.lit(1))), named), "/")}


def junk_page(html: Column, marks: float = 0.2) -> Column:
    """1 if at least ``marks`` of the page's words, outside its tags, hold no letter or digit, else 0; null without any word."""
    text = F.regexp_replace(html, "<[^>]*>", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    return F.when(words > 0, (F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)")) >= words * marks).cast("int"))


def _on(names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n) == F.col(f"_{n}") for n in names])


def _prefixed(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumnsRenamed({n: f"_{n}" for n in names})


def path_templates(pages: DataFrame, many: int = 20, rare: float = 0.05, alike: float = 1.96,
                   prior_pages: float = 5.0) -> DataFrame:
    """``(host, *LEVELS, template, purity)`` for each path form in ``pages`` (``host``, ``LEVELS``, ``bad``).

    ``bad`` is 1, 0 or null (not labelled). Below a node with more than ``many`` different segments,
    those with less than ``rare`` of its pages become ``*``. Siblings whose bad share lies within
    ``alike`` standard errors of their common share are merged. ``purity`` counts ``prior_pages``
    pages beside the template's labelled ones; it is null without any. They have the bad share of all hosts with
    the same one of ``BAD_HOST_WORDS``, or the overall one for a host without such a word.
    """
    forms = materialize(pages.groupBy("host", *LEVELS).agg(
        F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("labelled")))
    tree, above = forms, ["host"]
    for level in LEVELS:
        children = tree.groupBy(*above, level).agg(F.sum("pages").alias("_pages"))
        nodes = children.groupBy(*above).agg(F.count(F.lit(1)).alias("_children"), F.sum("_pages").alias("_all"))
        varying = (children.join(_prefixed(nodes, above), _on(above)).select(*above, level, "_pages", "_children", "_all")
                   .where((F.col("_children") > many) & (F.col("_pages") < F.col("_all") * rare)).select(*above, level))
        varying = _prefixed(materialize(varying), [*above, level]).withColumn("_varies", F.lit(True))
        tree = (tree.join(varying, _on([*above, level]), "left")
                .withColumn(f"t_{level}", F.when(F.col("_varies"), "*").otherwise(F.col(level)))
                .drop("_varies", *[f"_{n}" for n in [*above, level]]))
        above = [*above, f"t_{level}"]
    literal = [F.col(f"t_{s}") for s in LEVELS]
    template = F.concat_ws("/", *[F.when(t != "", t) for t in literal])
    # The siblings' common template: the last literal segment as a wildcard.
    tree = materialize(tree.withColumn("template", template).withColumn(
        "family", F.regexp_replace("template", r"[^/*][^/]*((/\*)*)\z", "*$1")))
    word = F.regexp_extract("host", _BAD_HOST, 2)
    sums = tree.groupBy(word.alias("word")).agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")).collect()  # one row for each bad word
    rate = F.lit(sum(r["bad"] for r in sums) / max(1, sum(r["labelled"] for r in sums)))
    for r in sums:
        if r["word"] and r["labelled"]:
            rate = F.when(word == r["word"], r["bad"] / r["labelled"]).otherwise(rate)
    templates = tree.groupBy("host", "family", "template").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled"))
    families = templates.groupBy("host", "family").agg(F.sum("bad").alias("_b"), F.sum("labelled").alias("_n"))
    share = F.col("_b") / F.greatest("_n", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    merged = ((F.col("labelled") > 0) & (F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - share) <= alike * error))
    branches = (templates.join(_prefixed(families, ["host", "family"]), _on(["host", "family"]))
                .withColumn("branch", F.when(merged, F.col("family")).otherwise(F.col("template"))))
    branches = materialize(branches.select("host", "template", "branch", "bad", "labelled"))
    judged = branches.groupBy("host", "branch").agg(
        F.when(F.sum("labelled") > 0, (F.sum("bad") + rate * prior_pages) / (F.sum("labelled") + prior_pages)).alias("purity"))
    named = (branches.join(_prefixed(judged, ["host", "branch"]), _on(["host", "branch"]))
             .select(F.col("host").alias("_host"), F.col("template").alias("_template"), F.col("branch"), "purity"))
    return (tree.join(named, _on(["host", "template"]))
            .select("host", *LEVELS, F.col("branch").alias("template"), "purity"))


def judged_urls(pages: DataFrame, rules: tuple = RULES, rejected_from: float = 0.8, bad: Column | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)``, one row for each row of ``pages``.

    ``pages`` has ``page_id`` and ``url``. The rule's verdict holds where one fits. Elsewhere a page is
    blocked if the bad share of its path template is at least ``rejected_from``. Pages under a
    rule, and pages of hosts named with one of ``BAD_HOST_WORDS``, are labelled examples. ``bad``, an expression over ``pages`` such as
    ``junk_page``, labels the others with 1 or 0, so that parts of one host can differ. A
    null url, or one without ``://``, has an empty host and path. Other columns are not read.
    """
    marked = F.lit(None) if bad is None else bad
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), marked.cast("int").alias("marked"))
    rule, said = rule_for(F.col("host"), F.col("path"), rules)
    bad_host = F.col("host").rlike(_BAD_HOST)
    parsed = parsed.withColumns({"rule": rule, "said": said}).withColumns({
        "bad": F.when(bad_host | (F.col("said") == "block"), 1).when(F.col("said") == "allow", 0).otherwise(F.col("marked")),
        **_segments(F.col("path"))})
    keys = ["host", *LEVELS]
    templates = _prefixed(materialize(path_templates(parsed.select(*keys, "bad"))), keys)
    learned = F.when(F.col("purity") >= rejected_from, "block").otherwise("allow")
    return (parsed.join(templates, _on(keys), "left")
            .select("page_id", "host", "path", "rule", F.coalesce("said", learned).alias("verdict"), "template", "purity"))


def judged_urls_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on the address of every page, learned from what the pages hold."""
    return judged_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), bad=junk_page(F.col("html")))
