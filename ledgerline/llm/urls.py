"""URL filter: hand-written rules first, then templates of paths that are mostly bad.

The paths of each host form a tree.  Segments that vary are replaced by wildcards: digits
always, and the rare ones of a place that has many different ones.  A branch that holds a single path
ends there, however long the path is.  What is left is a small tree of templates for every host.  Each template has a share of good urls among its labelled
ones.  Neighbours whose shares do not differ beyond chance are merged, so that rare templates
borrow the evidence of similar ones.  The share is smoothed, and templates below the limit are
blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict and rule; a rule is a host with all its subdomains, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words in a host or path that label a url as bad where no rule applies.
BAD_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "pills", "porn", "spam", "viagra", "xxx")


def host_of(url: Column | str) -> Column:
    """What follows the first ``://``, up to the path, in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Verdict and text of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def templates(paths: DataFrame, most: int, frequent: int) -> DataFrame:
    """Add ``template`` and ``parent`` to rows with ``host`` and ``segments``, level by level from
    the root until every path ends or is alone in its branch.

    Rows are distinct paths, with the numbers of their ``good`` and ``bad`` urls.
    """
    tree = paths.withColumns({"template": F.lit(""), "parent": F.lit("")})
    done = tree.where(F.size("segments") == 0)
    tree = tree.where(F.size("segments") > 0)
    level = 0
    while not tree.isEmpty():
        segment = F.get("segments", F.lit(level))
        children = tree.groupBy("host", "template", segment.alias("child")).agg(
            F.count("*").alias("paths"), F.sum(F.col("good") + F.col("bad")).alias("urls")
        )
        place = Window.partitionBy("host", "template")
        named = F.when((F.count("*").over(place) > most) & (F.col("urls") < frequent), F.lit("*")).otherwise(F.col("child"))
        children = children.select(
            F.col("host").alias("of_host"),
            F.col("template").alias("of_template"),
            F.col("child").alias("of_child"),
            named.alias("name"),
            (F.sum("paths").over(place) == 1).alias("alone"),
        )
        here = (F.col("host") == F.col("of_host")) & (F.col("template") == F.col("of_template")) & (segment == F.col("of_child"))
        rest = F.array_join(F.slice("segments", level + 1, F.size("segments")), "/")
        name = F.when(F.col("alone"), rest).otherwise(F.col("name"))
        named_tree = (
            tree.join(children, here)
            .withColumn("parent", F.col("template"))
            .withColumn("template", F.concat("template", F.lit("/"), name))
            .withColumn("ends", F.col("alone") | (F.size("segments") == level + 1))
            .select(*tree.columns, "ends")
        )
        level_done = stored(named_tree, "url-templates")
        done = done.unionByName(level_done.where("ends").drop("ends"))
        tree = level_done.where("not ends").drop("ends")
        level += 1
    return done


def purity(tree: DataFrame, strength: float) -> DataFrame:
    """The smoothed share of good urls of each template, after similar neighbours are merged."""
    leaves = tree.groupBy("host", "parent", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    # A place has few templates for its urls, as wildcards replace rare segments where there are many.
    beside = Window.partitionBy("host", "parent").orderBy(F.col("bad") / (F.col("good") + F.col("bad")), "template")
    good, bad = F.lag("good").over(beside), F.lag("bad").over(beside)
    size, size_before = F.col("good") + F.col("bad"), good + bad
    pooled = (F.col("bad") + bad) / (size + size_before)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / size + 1 / size_before))
    apart = F.abs(F.col("bad") / size - bad / size_before) > 1.96 * spread
    merged = leaves.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "branch", F.sum("apart").over(beside.rowsBetween(Window.unboundedPreceding, 0))
    )
    branch = Window.partitionBy("host", "parent", "branch")
    good, bad = F.sum("good").over(branch), F.sum("bad").over(branch)
    return merged.select(
        F.col("host").alias("of_host"),
        F.col("template").alias("of_template"),
        ((good + strength / 2) / (good + bad + strength)).alias("purity"),
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    bad_words: Sequence[str] = BAD_WORDS,
    limit: float = 0.4,
    strength: float = 4.0,
    most: int = 32,
    frequent: int = 10,
) -> DataFrame:
    """Allow or block every url.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Returns one row per
    row: ``page_id``, ``host``, ``path``, ``rule`` (the longest one that fits, else null),
    ``verdict`` (``allow`` or ``block``), ``template`` and ``purity``.

    Urls that a rule decides are labelled by it, all others by ``bad_words``.  Where a place has more
    than ``most`` different segments, those with less than ``frequent`` urls become one wildcard.
    ``strength`` is the number of urls, half of them good, that smoothing adds.  Templates with a
    purity of ``limit`` or less are blocked, so a bad url that is alone in its place is too.  A missing url, or one without ``://``, has an empty host
    and path; such rows share a template and are judged like others.
    """
    judged = (
        pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
        .withColumn("found", _by_rule(rules))
        .withColumn("words", F.split(F.translate(F.concat("host", "path"), CAPITALS, SMALL), r"[^a-z]+"))
        .withColumn("named_bad", F.arrays_overlap("words", F.array(*map(F.lit, bad_words))))
        .withColumn("is_bad", F.coalesce(F.col("found.verdict") == "block", F.col("named_bad")).cast("int"))
    )
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), lambda s: s != "")
    judged = judged.withColumn("segments", segments)
    shapes = stored(
        judged.groupBy("host", "segments").agg(F.sum("is_bad").alias("bad"), F.sum(1 - F.col("is_bad")).alias("good")),
        "url-shapes",
    )
    tree = templates(shapes, most, frequent)
    rated = tree.join(
        purity(tree, strength), (F.col("host") == F.col("of_host")) & (F.col("template") == F.col("of_template"))
    ).select(F.col("host").alias("of_host"), F.col("segments").alias("of_segments"), "template", "purity")
    method = F.when(F.col("purity") <= limit, "block").otherwise("allow")
    return judged.join(
        rated, (F.col("host") == F.col("of_host")) & (F.col("segments") == F.col("of_segments")), "left"
    ).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", method).alias("verdict"),
        "template",
        "purity",
    )
