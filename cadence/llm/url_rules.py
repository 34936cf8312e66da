"""Judge URLs by host and path rules with a sort-merge range join, in DataFrame operations only.

Written with its host reversed (``com.example.www``) and its path behind, a rule
covers one interval of keys: everything that starts with it.  Intervals of rules
nest or lie apart, so a sorted sweep needs only the innermost rule still open at
each key, and falls back to the rule around it where one closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sorts after every character of a URL.
LAST = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): host after the first ``://`` in lower case, path up to the query; both '' if there is none."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _turning_points(rules: DataFrame) -> DataFrame:
    """(domain, at, open): where the innermost open rule of a domain changes, and to which one."""
    prefixes = rules.where(F.length("path") > 0).select(
        "domain", "path", F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("size")
    )
    around = (
        prefixes.select("domain", F.col("path").alias("inner"), F.expr("substring(path, 1, size)").alias("path"))
        .join(rules, ["domain", "path"])
        .groupBy("domain", F.col("inner").alias("path"))
        .agg(F.max_by(F.struct("rule", "verdict"), F.length("path")).alias("outer"))
    )
    opens = rules.select("domain", F.col("path").alias("at"), F.struct("rule", "verdict").alias("open"))
    closes = rules.join(around, ["domain", "path"], "left").select(
        "domain", F.concat("path", F.lit(LAST)).alias("at"), F.coalesce("outer", F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))).alias("open")
    )
    return opens.unionByName(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", spread: int = 64) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the path starts with its own; the longest rule wins, and
    ``default`` holds where none fits.  A null URL or one without ``://`` has an
    empty host and path and fits no rule with a host.  Of rules that repeat a
    host and path, the smallest verdict counts; rules with a null are ignored.
    Repeated pages are judged alike; columns of ``pages`` named like the new ones
    are replaced.

    Each distinct address is judged once.  The sweep of a domain is dealt over
    ``spread`` parts, so a host with most of the pages is no single task.
    """
    host, path = url_parts(F.col(url))
    pages = pages.withColumn("_host", host).withColumn("_path", path).drop("host", "path", "rule", "verdict")
    rules = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("verdict"))
        .select(reversed_host(F.col("host")).alias("domain"), "path", F.concat("host", "path").alias("rule"), "verdict")
    )
    turns = _turning_points(rules).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))

    addresses = pages.select("_host", "_path").distinct()
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: reversed_host(F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    asked = addresses.select("_host", "_path", F.explode(F.array_distinct(domains)).alias("domain")).join(
        rules.select("domain").distinct(), "domain", "left_semi"
    )
    events = asked.select(
        "domain", F.pmod(F.xxhash64("_host", "_path"), F.lit(spread)).cast("int").alias("part"), F.col("_path").alias("at"), "_host", F.lit(1).alias("asks")
    ).unionByName(turns.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    sweep = Window.partitionBy("domain", "part").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    fitted = (
        events.withColumn("hit", F.last("open", ignorenulls=True).over(sweep))
        .where((F.col("asks") == 1) & F.col("hit.rule").isNotNull())
        .groupBy("_host", F.col("at").alias("_path"))
        .agg(F.max_by("hit", F.struct(F.length("hit.rule"), F.length("domain"))).alias("hit"))
    )
    return pages.join(fitted, ["_host", "_path"], "left").select(
        *[c for c in pages.columns if c not in ("_host", "_path")],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
    )
